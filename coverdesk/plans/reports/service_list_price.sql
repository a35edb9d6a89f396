-- uses: pending_lines
SELECT request_id, count(*) AS line_count,
       sum(coalesce(default_service_list_price_usd, 0))::DOUBLE AS list_price
FROM pending_lines
GROUP BY request_id
