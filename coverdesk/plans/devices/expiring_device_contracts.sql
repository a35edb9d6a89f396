-- uses: device_readings
WITH newest AS (
    SELECT *
    FROM device_readings
    WHERE id IS NOT NULL AND account_identifier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, account_identifier, serial
        ORDER BY collection_date DESC, updated_date DESC NULLS LAST,
                 contract_number DESC NULLS LAST, contract_lines_status DESC NULLS LAST,
                 contract_line_end_date DESC NULLS LAST, snt DESC NULLS LAST) = 1
)
SELECT id, account_identifier, contract_number, count(*) AS device_count,
       min(contract_line_end_date) AS first_end_date,
       coalesce(sum(snt), 0)::DOUBLE AS basic_service_usd
FROM newest
WHERE contract_lines_status = 'ACTIVE'
  AND contract_line_end_date BETWEEN DATE '2024-03-05' AND DATE '2024-03-05' + 90
GROUP BY id, account_identifier, contract_number
