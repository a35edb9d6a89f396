WITH sizes(table_name, n) AS (
    SELECT 'installed_base', count(*) FROM installed_base
    UNION ALL SELECT 'asset_coverage', count(*) FROM asset_coverage
    UNION ALL SELECT 'support_cases', count(*) FROM support_cases
    UNION ALL SELECT 'telemetry', count(*) FROM telemetry
    UNION ALL SELECT 'lifecycle_stages', count(*) FROM lifecycle_stages
    UNION ALL SELECT 'ea_details', count(*) FROM ea_details
    UNION ALL SELECT 'ea_eligibility', count(*) FROM ea_eligibility
    UNION ALL SELECT 'requests', count(*) FROM requests
)
SELECT table_name, DATE '2024-03-03' + night AS snapshot_date, table_name || '_bkp' AS backup_name,
       n AS rows_inserted, n * night AS rows_total
FROM (SELECT *, unnest([1, 2]) AS night FROM sizes)
