-- uses: dated_lines
SELECT customer_id, account_identifier, product_id, coverage, ldos,
       asset_list_amount::DOUBLE AS asset_list_amount,
       default_service_list_price_usd::DOUBLE AS default_service_list_price_usd,
       concat_ws(',',
           if(customer_id != '' AND account_identifier IN ('SAV', 'GU', 'CAV', 'CR'),
              NULL, 'no_account'),
           if(coverage IN ('COVERED', 'NOT COVERED'), NULL, 'bad_coverage'),
           if(support_end IS NULL, 'bad_ldos', NULL),
           if(asset_list_amount < 0 OR default_service_list_price_usd < 0, 'negative_amount', NULL)
       ) AS reasons
FROM dated_lines
WHERE reasons != ''
