-- uses: listed_accounts
SELECT customer_id AS account_id, account_identifier AS account_type, customer_name,
       contract_number, contract_type, covered_line_status AS line_status,
       contract_line_end_quarter AS end_quarter, sntc_sspt_offer_flag AS offer_group,
       business_entity_name, product_id, item_quantity::DOUBLE AS quantity,
       annual_extended_contract_line_list_usd_amount::DOUBLE AS annual_list_price
FROM installed_base
SEMI JOIN listed_accounts l ON customer_id = l.account_id AND account_identifier = l.account_type
WHERE contract_number IS NOT NULL
