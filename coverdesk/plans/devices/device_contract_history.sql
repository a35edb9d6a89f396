-- uses: device_readings
WITH kept AS (
    SELECT serial, timezone('UTC', collection_date) AS seen, contract_number, contract_lines_status
    FROM device_readings
    QUALIFY row_number() OVER (PARTITION BY serial, collection_date ORDER BY recency) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY serial ORDER BY seen)
              - row_number() OVER (PARTITION BY serial, contract_number, contract_lines_status
                                   ORDER BY seen) AS island
    FROM kept
)
SELECT serial, min(seen) AS valid_from,
       lead(min(seen)) OVER (PARTITION BY serial ORDER BY min(seen)) AS valid_to,
       contract_number, contract_lines_status, count(*) AS reading_count
FROM islands
GROUP BY serial, contract_number, contract_lines_status, island
