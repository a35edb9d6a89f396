-- uses: line_gains
SELECT customer_id, account_identifier, count(*) AS line_count,
       sum(gain) / 1000 AS opportunity_kusd, sum(sum(gain)) OVER () / 1000 AS total_kusd
FROM line_gains
WHERE sale = 'baseline'
GROUP BY customer_id, account_identifier
