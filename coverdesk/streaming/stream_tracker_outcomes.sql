WITH calls AS (
    SELECT DISTINCT call_id, request_id, timezone('UTC', called_at) AS called,
           coalesce(http_status BETWEEN 200 AND 299, false) AS posted
    FROM tracker_calls SEMI JOIN requests USING (request_id)
)
SELECT request_id, count(*) AS attempts, count(*) FILTER (NOT posted) AS failures,
       max(called) AS last_called_at,
       if(last(posted ORDER BY called, call_id), 'Closed', 'On Hold') AS status,
       min(called) FILTER (posted) AS first_success_at
FROM calls
GROUP BY request_id
