-- uses: listed_accounts
SELECT customer_id AS account_id, account_identifier AS account_type, customer_name, product_id,
       product_family, product_type, ldos, item_quantity::DOUBLE AS quantity,
       default_service_list_price_usd::DOUBLE AS service_list_price
FROM installed_base
SEMI JOIN listed_accounts l ON customer_id = l.account_id AND account_identifier = l.account_type
WHERE coverage = 'NOT COVERED'
