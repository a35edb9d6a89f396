-- uses: id_pieces
SELECT assigned_da, account_type,
       string_agg(account_id, ';' ORDER BY request_id, position) AS id_list,
       count(*) AS id_count, count(DISTINCT request_id) AS request_count
FROM id_pieces JOIN requests USING (request_id)
WHERE assigned_da != '' AND account_id != ''
GROUP BY ALL
