-- uses: incidents
WITH dated AS (
    SELECT tech_name, timezone('UTC', incdt_creation_date)::DATE AS created_on,
           timezone('UTC', closed_date)::DATE AS closed_on
    FROM incidents
    WHERE incdt_creation_date IS NOT NULL
      AND (closed_date IS NULL OR closed_date >= incdt_creation_date)
), calendar AS (
    SELECT tech_name,
           unnest(generate_series(min(created_on), DATE '2024-03-04', INTERVAL 1 DAY))::DATE AS day
    FROM dated
    GROUP BY tech_name
)
SELECT calendar.tech_name, day, count(*) FILTER (created_on = day) AS opened,
       count(*) FILTER (closed_on = day) AS closed,
       count(*) FILTER (created_on <= day AND (closed_on IS NULL OR closed_on > day)) AS backlog
FROM calendar JOIN dated ON calendar.tech_name IS NOT DISTINCT FROM dated.tech_name
GROUP BY calendar.tech_name, day
