-- uses: current_sheet
WITH tail AS (
    SELECT row_id, row_no, string_split(cells[1].value, '.')[1] AS request_key
    FROM current_sheet
    ORDER BY row_no DESC, row_id DESC
    LIMIT 4000
)
SELECT request_key, last(row_id ORDER BY row_no, row_id) AS row_id, max(row_no) AS row_no,
       count(*) AS row_count
FROM tail
WHERE request_key IS NOT NULL
GROUP BY request_key
