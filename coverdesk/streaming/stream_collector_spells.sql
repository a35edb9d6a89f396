WITH collections AS (
    SELECT DISTINCT appliance_id, timezone('UTC', collection_date) AS seen
    FROM telemetry
    WHERE appliance_id IS NOT NULL AND collection_date IS NOT NULL
), marked AS (
    SELECT *, lag(seen) OVER (PARTITION BY appliance_id ORDER BY seen) + INTERVAL 20 DAY <= seen
              AS after_silence
    FROM collections
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY appliance_id ORDER BY seen) AS spell
    FROM marked
)
SELECT appliance_id, min(seen) AS first_collection, max(seen) AS last_collection,
       count(*) AS collection_count, max(seen) + INTERVAL 20 DAY <= TIMESTAMP '2024-03-05' AS ended
FROM numbered
GROUP BY appliance_id, spell
