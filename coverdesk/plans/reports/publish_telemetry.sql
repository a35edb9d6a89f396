-- uses: pending_links
SELECT request_id * 4 AS report_key, request_id, coalesce(party_id, 0) AS party_id,
       'Y' AS active_yorn, equipment_type_description, appliance_id, inventory,
       coalesce(strftime(timezone('UTC', collection_date), '%Y-%m-%d %H:%M:%S'), '3500-01-01')
           AS collection_date,
       product_id, product_family, business_entity, sub_business_entity,
       if(equipment_type IS NULL, 0,
          try_cast(regexp_extract(equipment_type, '^(\d+)(\.|$)', 1) AS DOUBLE)) AS equipment_type,
       product_type, coalesce(last_date_of_support::VARCHAR, '3500-01-01') AS last_date_of_support,
       contract_number, contract_lines_status,
       coalesce(strftime(timezone('UTC', updated_date), '%Y-%m-%d %H:%M:%S'), '3500-01-01')
           AS updated_date,
       sspt_yorn AS eligible, adjusted_category, serial_number, snt::DOUBLE AS snt
FROM telemetry JOIN pending_links ON id = account_id AND account_identifier = account_type
