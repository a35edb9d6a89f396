-- uses: priced_lines
SELECT customer_id, account_identifier, contract_number, product_id, contract_type,
       sntc_sspt_offer_flag, uplift_price::DOUBLE AS uplift_price
FROM priced_lines
