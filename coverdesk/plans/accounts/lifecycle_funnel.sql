WITH standing AS (
    SELECT cx_usecase_name, max(stage) AS furthest
    FROM lifecycle_stages
    WHERE customer_id IS NOT NULL AND customer_identifier IS NOT NULL
      AND cx_usecase_name IS NOT NULL AND stage BETWEEN 1 AND 6
    GROUP BY cx_usecase_name, customer_id, customer_identifier
)
SELECT cx_usecase_name, stage, count(*) FILTER (furthest = stage) AS accounts_at,
       count(*) FILTER (furthest >= stage) AS accounts_reached,
       accounts_reached / nullif(count(*) FILTER (stage > 1 AND furthest >= stage - 1), 0)
           AS conversion
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS stage FROM standing)
GROUP BY cx_usecase_name, stage
