-- uses: sheet_to_rows
SELECT row_id, row_no, modified_at,
       (SELECT timezone('UTC', min(modified_at)) FROM sheet_rows v WHERE v.row_id = s.row_id)
           AS first_modified_at,
       split_part(request_id, '.', 1) AS request_key, status, op_status, assigned_da
FROM sheet_to_rows s
