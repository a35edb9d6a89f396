-- uses: pending_lines
WITH cleaned AS (
    SELECT * REPLACE (if(abs(sspt_pricing) % 0.02 = 0.005, trunc(sspt_pricing, 2),
                         round(sspt_pricing, 2)) AS sspt_pricing)
    FROM pending_lines
)
SELECT request_id * 4 AS report_key, request_id, coverage,
       coalesce(contract_number, 0) AS contract_number, covered_line_status, contract_type,
       contract_line_end_quarter, coalesce(COLUMNS('_fiscal_year$'), 0), offer_type_name, asset_type,
       coalesce(ldos, '3500-01-01') AS ldos, business_entity_name, sub_business_entity_name,
       product_family, product_id, product_type,
       coalesce(COLUMNS('_usd$|_amount$|_quantity$'), 0)::DOUBLE,
       convertsto, sntc_sspt_offer_flag, current_sspt_flag, offer_category_l1, service_level,
       coalesce(multiplier, 0)::DOUBLE AS multiplier, uplift, adjusted_category,
       coalesce(COLUMNS('_pricing$'), 0)::DOUBLE, coalesce(COLUMNS('_pricing_l[12]$'), 0)::DOUBLE,
       eligible, channel_partner_name, service_brand_code, success_track_yorn, sales_level_2
FROM cleaned
