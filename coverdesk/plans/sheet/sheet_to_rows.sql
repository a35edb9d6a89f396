-- uses: current_sheet
WITH titled AS (
    SELECT *, [coalesce([cell.value FOR cell IN cells IF cell.title = wanted][-1], '')
               FOR wanted IN ['Request ID', 'Date Created', 'Assigned DA', 'Customer Name',
                              'ID TYPE', 'SAV ID', 'GU ID', 'CAV ID', 'CR Party ID', 'Contract ID',
                              'Lvl1', 'Lvl2 (Region)', 'Status', 'OP Status', 'Inventory Name',
                              'Appliance ID', 'Uploaded Time', 'Notes']] AS f
    FROM current_sheet
)
SELECT row_id, row_no, timezone('UTC', modified_at) AS modified_at,
       f[1] AS request_id, f[2] AS date_created, f[3] AS assigned_da, f[4] AS customer_name,
       f[5] AS id_type, f[6] AS sav_id, f[7] AS gu_id, f[8] AS cav_id, f[9] AS cr_party_id,
       f[10] AS contract_id, f[11] AS lvl1, f[12] AS lvl2_region, f[13] AS status,
       f[14] AS op_status, f[15] AS inventory_name, f[16] AS appliance_id, f[17] AS uploaded_time,
       f[18] AS notes
FROM titled
