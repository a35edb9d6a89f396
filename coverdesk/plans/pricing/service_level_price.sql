-- uses: priced_lines
SELECT customer_id, account_identifier, contract_number, product_id, service_level,
       base_price::DOUBLE AS base_price, level_price::DOUBLE AS level_price
FROM priced_lines
