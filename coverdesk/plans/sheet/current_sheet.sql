-- Each sheet row's newest version.
SELECT * FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY modified_at DESC) = 1
