-- uses: pending_links
SELECT request_id * 4 AS report_key, request_id, e.account_id, account_name, architecture,
       COLUMNS('_flag$'), coalesce(sspt_list_price, 0)::DOUBLE AS sspt_list_price,
       coalesce(item_qty, 0) AS item_qty, account_identifier
FROM ea_eligibility e
JOIN pending_links l ON e.account_id = l.account_id AND account_identifier = account_type
