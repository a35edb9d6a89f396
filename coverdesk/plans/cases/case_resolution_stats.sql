-- uses: incidents
WITH timed AS (
    SELECT *, CASE WHEN isfinite(final_time_to_resolution) AND final_time_to_resolution >= 0
                   THEN final_time_to_resolution END AS took
    FROM incidents
)
SELECT sr_creation_fy_quarter, tech_name, max_severity_int, count(*) AS incident_count,
       count(*) - count(closed_date) AS open_count, count(took) AS timed_count,
       avg(took) AS mean_hours, quantile_cont(took, 0.5) AS median_hours,
       quantile_cont(took, 0.9) AS p90_hours
FROM timed
GROUP BY ALL
