-- uses: sheet_to_rows
SELECT * FROM sheet_to_rows WHERE modified_at >= TIMESTAMP '2024-03-01'
