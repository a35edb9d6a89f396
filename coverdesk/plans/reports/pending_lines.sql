-- uses: pending_links
SELECT request_id, request_type, installed_base.*
FROM installed_base
JOIN pending_links ON customer_id = account_id AND account_identifier = account_type
