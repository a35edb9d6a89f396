-- uses: sheet_to_rows
WITH appended AS (
    SELECT r.request_id::VARCHAR AS request_id,
           (SELECT coalesce(max(row_no), 0) FROM sheet_to_rows)
               + row_number() OVER (ORDER BY r.request_id) AS row_no,
           strftime(timezone('UTC', date_created), '%Y-%m-%d %H:%M:%S') AS date_created,
           nullif(assigned_da, '') AS assigned_da, nullif(customer_name, '') AS customer_name,
           nullif(id_type, '') AS id_type, nullif(sav_id, '') AS sav_id, nullif(gu_id, '') AS gu_id,
           nullif(cav_id, '') AS cav_id, nullif(cr_party_id, '') AS cr_party_id,
           nullif(status, '') AS status
    FROM requests r
    WHERE r.request_id::VARCHAR NOT IN (SELECT split_part(request_id, '.', 1) FROM sheet_to_rows)
)
SELECT *, list_count([request_id, date_created, assigned_da, customer_name, id_type, sav_id, gu_id,
                      cav_id, cr_party_id, status])::INT AS cell_count
FROM appended
