-- uses: current_sheet
SELECT row_id, row_no, row_number() OVER (ORDER BY row_no, row_id) - 1 AS position
FROM current_sheet
