SELECT incident_id, id, flag, contract_type, sr_product_id, convertsto, sntc_sspt_offer_flag,
       current_sspt_flag, service_level, p.adjusted_category AS product_band,
       COLUMNS(['l1nbd', 'l1swt', 'l2nbd', 'l2swt'])::DOUBLE
FROM support_cases
LEFT JOIN contract_types USING (contract_type)
LEFT JOIN price_list p ON p.product_sku = sr_product_id
