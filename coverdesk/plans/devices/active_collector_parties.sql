SELECT id, account_identifier,
       array_to_string(list_sort(list(DISTINCT coalesce(party_id, 0))), ',') AS party_list,
       count(DISTINCT coalesce(party_id, 0)) AS party_count,
       count(DISTINCT appliance_id) AS collector_count,
       timezone('UTC', max(collection_date)) AS last_collection
FROM telemetry
WHERE id IS NOT NULL AND account_identifier IS NOT NULL
GROUP BY id, account_identifier
