-- uses: sheet_to_rows
WITH open_work AS (
    SELECT *, [string_split(split_part(replace(typed, ' ', ''), '.', 1), ',')
               FOR typed IN [sav_id, gu_id, cav_id, cr_party_id, contract_id]] AS lists
    FROM sheet_to_rows
    WHERE modified_at >= TIMESTAMP '2024-03-01' AND status = 'Validated'
      AND op_status = 'In Process' AND assigned_da != ''
      AND regexp_full_match(request_id, '\d{1,18}(\.\d+)?')
)
SELECT row_id, split_part(request_id, '.', 1)::BIGINT AS request_id, assigned_da, id_type,
       lists[1] AS sav_list, lists[2] AS gu_list, lists[3] AS cav_list, lists[4] AS cr_list,
       lists[5] AS contract_list, split_part(replace(lvl1, '_', ''), '-', 1) AS region,
       CASE WHEN regexp_full_match(date_created, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(date_created, '%Y-%m-%d %H:%M:%S') END AS date_created
FROM open_work
