-- uses: pending_links
WITH viewed AS (
    FROM support_cases
    UNION ALL
    SELECT * REPLACE (party_id::VARCHAR AS id, 'CR' AS flag) FROM support_cases WHERE flag = 'GU'
)
SELECT request_id * 4 AS report_key, request_id,
       coalesce(try_cast(max_severity_int AS INT), 0) AS max_severity_int,
       coalesce(COLUMNS(['sr_creation_fy_quarter', 'incdt_closed_fiscal_qtr_nm',
                         'current_serial_number']), ''),
       if(regexp_full_match(bug_cnt, '\d+(\.\d+)?'), try_cast(bug_cnt AS DOUBLE), 0) AS bug_cnt,
       coalesce(contract_number, 0) AS contract_number,
       coalesce(COLUMNS(['contract_type', 'resolution_code', 'part_number']), ''),
       coalesce(ru_bk_product_family_id, '') AS hybrid_product_family,
       coalesce(COLUMNS(['sub_tech_name', 'sr_product_id', 'case_number']), ''),
       coalesce(party_id, 0) AS party_id, coalesce(party_name, '') AS party_name, id,
       coalesce(be_int, '') AS be_int,
       coalesce(strftime(timezone('UTC', data_extracted_date), '%Y-%m-%d %H:%M:%S'), '3500-01-01')
           AS data_extracted_date,
       coalesce(adjusted_category, '') AS adjusted_category,
       if(NOT isnan(COLUMNS('_resolution$|_time$')), COLUMNS('_resolution$|_time$'), 0),
       coalesce(incident_number, '') AS incident_number, coalesce(product_sku, '') AS st_product_sku,
       coalesce(strftime(timezone('UTC', incdt_creation_date), '%Y-%m-%d %H:%M:%S'), '3500-01-01')
           AS creation_date
FROM viewed JOIN pending_links ON id = account_id AND flag = account_type
