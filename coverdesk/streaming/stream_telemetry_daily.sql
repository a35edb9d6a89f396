-- uses: device_readings
SELECT id, account_identifier, timezone('UTC', collection_date)::DATE AS day,
       count(DISTINCT (serial, collection_date)) AS reading_count,
       count(DISTINCT serial) AS device_count,
       count(DISTINCT serial) - count(DISTINCT serial) FILTER (contract_lines_status = 'ACTIVE')
           AS uncovered_devices
FROM device_readings
WHERE id IS NOT NULL AND account_identifier IS NOT NULL
GROUP BY ALL
