WITH sides AS (
    SELECT 'line' AS side, contract_type, convertsto, sntc_sspt_offer_flag, current_sspt_flag,
           service_level, multiplier::VARCHAR AS multiplier, uplift
    FROM installed_base
    UNION ALL
    SELECT 'mapping', contract_type, convertsto, sntc_sspt_offer_flag, current_sspt_flag,
           service_level, multiplier::VARCHAR, uplift
    FROM contract_types
)
SELECT contract_type, field, line_value,
       if(contract_type IN (SELECT contract_type FROM contract_types), 'differs', 'unknown_type')
           AS problem,
       count(*) AS line_count
FROM sides UNPIVOT INCLUDE NULLS (line_value FOR field IN (
    convertsto, sntc_sspt_offer_flag, current_sspt_flag, service_level, multiplier, uplift))
WHERE contract_type IS NOT NULL
GROUP BY contract_type, field, line_value
HAVING bool_and(side = 'line')
