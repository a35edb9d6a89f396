-- uses: pending, pending_lines, publish_telemetry
WITH packaged AS (
    SELECT *, CASE WHEN request_id NOT IN (SELECT request_id FROM pending_lines) THEN 'No Report'
                   WHEN request_id IN (SELECT request_id FROM publish_telemetry) THEN 'Prime'
                   ELSE 'Lite' END AS package
    FROM pending
)
SELECT request_id, request_id * 4 AS report_key, package AS oa_package_type,
       if(package = 'No Report', 'N/A', 'https://reports.example.com/' || report_key) AS oa_url,
       'analyst0@example.com' AS assigned_da, if(status = 'N/A', 'No IB data', '') AS rejected_reason,
       '2024-03-05' AS da_assigned_date, '2024-03-05' AS op_complete_date,
       timezone('UTC', date_created)::DATE::VARCHAR AS date_created,
       coalesce(arrival_date::VARCHAR, '3500-01-01') AS arrival_date
FROM packaged
