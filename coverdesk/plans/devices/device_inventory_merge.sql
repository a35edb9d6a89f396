-- uses: device_readings
SELECT serial, timezone('UTC', min(collection_date) OVER (PARTITION BY serial)) AS first_seen,
       timezone('UTC', collection_date) AS last_seen, timezone('UTC', updated_date) AS updated_date,
       contract_number, contract_lines_status
FROM device_readings
QUALIFY recency = 1
