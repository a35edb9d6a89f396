WITH dated AS (
    SELECT assigned_da, timezone('UTC', date_created)::DATE AS created,
           CASE WHEN regexp_full_match(op_complete_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(op_complete_date AS DATE) END AS completed
    FROM requests
    WHERE assigned_da != ''
), timed AS (
    SELECT *, CASE WHEN completed >= created THEN
              len([n FOR n IN range(1, completed - created + 1) IF isodow(created + n::INT) <= 5])
              END AS working_days
    FROM dated
)
SELECT assigned_da, date_trunc('month', created)::DATE AS month, count(*) AS request_count,
       count(working_days) AS completed_count, avg(working_days) AS mean_days,
       max(working_days)::INT AS max_days
FROM timed
GROUP BY ALL
