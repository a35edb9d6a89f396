-- uses: line_gains
SELECT customer_id, account_identifier, count(*) AS line_count,
       count(*) FILTER (regexp_matches(product_id, 'DN[12]-HW-APL')) AS appliance_lines,
       sum(current_price + gain)::DOUBLE AS estimate_usd, sum(current_price)::DOUBLE AS current_usd,
       if(sum(gain) % 0.2 = 0.05, trunc(sum(gain), 1), round(sum(gain), 1))::DOUBLE
           AS opportunity_usd
FROM line_gains
WHERE sale = 'track'
GROUP BY customer_id, account_identifier
