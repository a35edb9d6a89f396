-- uses: pending_requests, listed_accounts, tracker_close_out
WITH chosen AS (
    SELECT request_id FROM pending_requests WHERE found
), listed AS (
    FROM listed_accounts JOIN chosen USING (request_id)
), facts(source, account_id, account_type) AS (
    SELECT 'lines', customer_id, account_identifier FROM installed_base
    UNION ALL SELECT 'assets', customer_id, account_identifier FROM asset_coverage
    UNION ALL SELECT 'cases', id, flag FROM support_cases
    UNION ALL SELECT 'cases', party_id::VARCHAR, 'CR' FROM support_cases WHERE flag = 'GU'
    UNION ALL SELECT 'readings', id, account_identifier FROM telemetry
    UNION ALL SELECT 'stages', customer_id, customer_identifier FROM lifecycle_stages
    UNION ALL SELECT 'details', account_id, account_identifier FROM ea_details
    UNION ALL SELECT 'eligibility', account_id, account_identifier FROM ea_eligibility
), published AS (
    SELECT request_id, source
    FROM (FROM facts SEMI JOIN listed USING (account_id, account_type)) JOIN listed USING (account_id)
)
SELECT request_id, request_id * 4 AS report_key,
       count(*) FILTER (source = 'lines') AS installed_base_rows,
       count(*) FILTER (source = 'assets') AS asset_coverage_rows,
       count(*) FILTER (source = 'cases') AS support_cases_rows,
       count(*) FILTER (source = 'readings') AS telemetry_rows,
       count(*) FILTER (source = 'stages') AS lifecycle_stages_rows,
       count(*) FILTER (source = 'details') AS ea_details_rows,
       count(*) FILTER (source = 'eligibility') AS ea_eligibility_rows,
       CASE WHEN installed_base_rows = 0 THEN 'No Report' WHEN telemetry_rows > 0 THEN 'Prime'
            ELSE 'Lite' END AS package_type,
       status
FROM chosen JOIN tracker_close_out USING (request_id) LEFT JOIN published USING (request_id)
GROUP BY request_id, status
