WITH drawn AS (
    SELECT request_id, assigned_da, count(*) OVER (PARTITION BY assigned_da) AS stratum_size,
           row_number() OVER (PARTITION BY assigned_da
                              ORDER BY sha256('2024-03-05:' || request_id)) AS draw
    FROM requests
    WHERE status = 'Closed'
)
SELECT request_id, assigned_da, stratum_size, stratum_size / ((stratum_size + 9) // 10) AS weight
FROM drawn
WHERE draw <= (stratum_size + 9) // 10
