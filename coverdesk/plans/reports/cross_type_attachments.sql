-- uses: pending_lines
SELECT request_id, customer_id, account_identifier AS foreign_type, request_type,
       count(*) AS foreign_rows, sum(coalesce(asset_list_amount, 0))::DOUBLE AS foreign_amount
FROM pending_lines
WHERE account_identifier != request_type
GROUP BY ALL
