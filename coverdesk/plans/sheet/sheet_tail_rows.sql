-- uses: sheet_to_rows
SELECT * FROM sheet_to_rows ORDER BY row_no DESC, row_id DESC LIMIT 100
