-- uses: pending_links
SELECT request_id * 4 AS report_key, request_id, e.account_id, account_name, architecture,
       sub_architecture, product_id, product_family, product_category,
       coalesce(sspt_list_price, 0)::DOUBLE AS sspt_list_price, coalesce(item_qty, 0) AS item_qty,
       coalesce(list_price, 0)::DOUBLE AS list_price, account_identifier
FROM ea_details e
JOIN pending_links l ON e.account_id = l.account_id AND account_identifier = account_type
