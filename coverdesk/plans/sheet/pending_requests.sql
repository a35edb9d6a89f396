-- uses: sheet_intake, pending
SELECT wanted.request_id, p.request_id IS NOT NULL AS found, p.request_id * 4 AS report_key,
       timezone('UTC', date_created)::DATE AS date_created, assigned_da, campaign_name,
       customer_name, id_type, CASE WHEN found THEN coalesce(sav_id, '0') END AS sav_id,
       cav_id, cav_bu_id, gu_id, lvl1, lvl2, contract_id[:499] AS contract_id,
       inventory_name[:499] AS inventory_name, appliance_id[:499] AS appliance_id,
       cr_party_name[:499] AS cr_party_name, cr_party_id[:499] AS cr_party_id,
       da_comments, status, requester_name, op_status,
       nullif(da_assigned_date, '') AS da_assigned_date,
       nullif(op_complete_date, '') AS op_complete_date,
       nullif(uploaded_time, '') AS uploaded_time, oa_package_type, oa_url, rejected_reason
FROM (SELECT DISTINCT request_id FROM sheet_intake) wanted
LEFT JOIN pending p ON p.request_id = wanted.request_id
