WITH outcomes AS (
    SELECT request_id, count(DISTINCT call_id) AS calls, max(called_at) AS latest,
           last(http_status ORDER BY called_at, call_id) BETWEEN 200 AND 299 AS posted
    FROM tracker_calls
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN posted THEN 'Closed' WHEN calls > 0 THEN 'On Hold' ELSE status END AS status,
       CASE WHEN posted THEN strftime(timezone('UTC', latest), '%Y-%m-%d %H:%M:%S')
            WHEN calls > 0 THEN '' ELSE uploaded_time END AS uploaded_time,
       coalesce(calls, 0) AS attempts
FROM requests LEFT JOIN outcomes USING (request_id)
