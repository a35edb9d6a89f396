-- uses: sheet_to_rows
WITH sheet AS (
    SELECT split_part(request_id, '.', 1) AS request_key, status AS sheet_status,
           assigned_da AS sheet_analyst
    FROM sheet_to_rows
    WHERE request_key != ''
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY row_no DESC, row_id DESC) = 1
), tracker AS (
    SELECT request_id::VARCHAR AS request_key, coalesce(status, '') AS tracker_status,
           coalesce(assigned_da, '') AS tracker_analyst
    FROM requests
)
SELECT request_key,
       CASE WHEN sheet.request_key IS NULL THEN 'missing_in_sheet'
            WHEN tracker.request_key IS NULL THEN 'missing_in_tracker'
            WHEN sheet_status != tracker_status THEN 'status_differs'
            WHEN sheet_analyst != tracker_analyst THEN 'analyst_differs' END AS finding,
       sheet_status, tracker_status, sheet_analyst, tracker_analyst
FROM sheet FULL JOIN tracker USING (request_key)
WHERE finding IS NOT NULL
