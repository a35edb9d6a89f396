WITH loads AS (
    SELECT assigned_da, count(*) AS request_count,
           count(*) FILTER (op_status = 'In Process') AS in_process,
           min(timezone('UTC', date_created)::DATE) FILTER (op_status = 'In Process') AS oldest,
           DATE '2024-03-05' AS today
    FROM requests
    WHERE assigned_da != ''
    GROUP BY assigned_da
)
SELECT assigned_da, request_count, in_process, greatest(21 - in_process, 0) AS free_slots,
       len([day FOR day IN generate_series(oldest + 1, today, INTERVAL 1 DAY)
            IF isodow(day) <= 5])::INT AS longest_wait_days
FROM loads
