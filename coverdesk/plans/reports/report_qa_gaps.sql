-- uses: pending, pending_lines, publish_coverage, ib_attributes
WITH unchecked AS (
    SELECT request_id, customer_name,
           (SELECT count(*) FROM pending_lines l WHERE l.request_id = p.request_id)
               AS installed_base_rows,
           (SELECT count(*) FROM publish_coverage c WHERE c.request_id = p.request_id)
               AS asset_coverage_rows
    FROM pending p ANTI JOIN ib_attributes USING (request_id)
)
SELECT *, CASE WHEN installed_base_rows = 0 THEN 'No IB data'
               WHEN asset_coverage_rows = 0 THEN 'No coverage data'
               ELSE 'Nothing covered' END AS verdict
FROM unchecked
