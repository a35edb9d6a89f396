-- uses: sheet_to_rows
WITH sheet AS (
    SELECT *, split_part(request_id, '.', 1) AS request_key,
           row_number() OVER (PARTITION BY request_key ORDER BY row_no DESC, row_id DESC) AS place
    FROM sheet_to_rows
)
SELECT row_id, request_key, coalesce(r.status, s.status) AS status,
       if(r.status IS NULL, s.op_status, coalesce(r.op_status, '')) AS op_status,
       if(r.status IS NULL, s.assigned_da, coalesce(r.assigned_da, '')) AS assigned_da,
       if(r.status IS NULL, s.uploaded_time, '2024-03-05 00:00:00') AS uploaded_time,
       r.status IS NOT NULL AS updated
FROM sheet s
LEFT JOIN (FROM requests WHERE status = 'Closed') r
       ON r.request_id::VARCHAR = if(place = 1, request_key, NULL)
