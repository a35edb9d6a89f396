-- uses: id_pieces
WITH tallied AS (
    SELECT request_id, account_id, regexp_full_match(account_id, '[0-9]+') AS well_formed,
           EXISTS (FROM installed_base
                   WHERE customer_id = account_id AND account_identifier = account_type) AS known
    FROM id_pieces
    WHERE account_id != ''
), counts AS (
    SELECT request_id, count(DISTINCT account_id) AS id_count,
           count(account_id) - count(DISTINCT account_id) AS repeated_count,
           count(DISTINCT account_id) FILTER (NOT well_formed) AS malformed_count,
           count(DISTINCT account_id) FILTER (well_formed AND NOT known) AS unknown_count
    FROM requests LEFT JOIN tallied USING (request_id)
    GROUP BY request_id
)
SELECT *, CASE WHEN id_count = 0 THEN 'no_ids' WHEN malformed_count > 0 THEN 'malformed'
               WHEN unknown_count = id_count THEN 'no_data' WHEN unknown_count > 0 THEN 'partial'
               ELSE 'ok' END AS verdict
FROM counts
