WITH facts AS (
    SELECT customer_id AS account_id, account_identifier AS account_type, 1 AS line
    FROM installed_base
    UNION ALL BY NAME
    SELECT customer_id AS account_id, account_identifier AS account_type, coverage, asset_list_amount
    FROM asset_coverage
    UNION ALL BY NAME
    SELECT id AS account_id, flag AS account_type, incident_id FROM support_cases
    UNION ALL BY NAME
    SELECT id AS account_id, account_identifier AS account_type, appliance_id FROM telemetry
    UNION ALL BY NAME
    SELECT customer_id AS account_id, customer_identifier AS account_type, stage FROM lifecycle_stages
    UNION ALL BY NAME
    SELECT account_id, account_identifier AS account_type, list_price FROM ea_details
    UNION ALL BY NAME
    SELECT account_id, account_identifier AS account_type, existing_ea_cust_id_flag
    FROM ea_eligibility
)
SELECT account_id, account_type, count(line) AS line_count,
       coalesce(sum(asset_list_amount) FILTER (coverage = 'COVERED'), 0)::DOUBLE AS covered_value,
       coalesce(sum(asset_list_amount), 0)::DOUBLE AS asset_value,
       count(DISTINCT incident_id) AS incident_count, count(DISTINCT appliance_id) AS collector_count,
       max(stage) AS top_stage, coalesce(sum(list_price), 0)::DOUBLE AS agreement_value,
       coalesce(bool_or(existing_ea_cust_id_flag = 'Y'), false) AS has_agreement
FROM facts
WHERE account_id IS NOT NULL AND account_type IS NOT NULL
GROUP BY ALL
