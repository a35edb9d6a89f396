WITH versions AS (
    SELECT DISTINCT row_id, modified_at, timezone('UTC', modified_at)::DATE AS day FROM sheet_rows
), calendar AS (
    SELECT unnest(generate_series(min(day) + 1, max(day) + 1, INTERVAL 1 DAY))::DATE AS run_date
    FROM versions
), pulls AS (
    SELECT run_date, run_date - if(isodow(run_date) <= 2, 4, 1) AS since_date FROM calendar
)
SELECT run_date, since_date, count(row_id) AS version_count, count(DISTINCT row_id) AS row_count
FROM pulls LEFT JOIN versions ON day >= since_date AND day < run_date
GROUP BY ALL
