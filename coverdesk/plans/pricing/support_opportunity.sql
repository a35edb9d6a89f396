-- uses: line_gains
SELECT customer_id, account_identifier, count(*) AS line_count,
       if(sum(gain) % 0.2 = 0.05, trunc(sum(gain), 1), round(sum(gain), 1))::DOUBLE
           AS opportunity_usd
FROM line_gains
WHERE sale = 'support'
GROUP BY customer_id, account_identifier
