-- uses: incidents, device_readings
SELECT incident_id, serial, timezone('UTC', incdt_creation_date) AS incdt_creation_date,
       timezone('UTC', collection_date) AS seen_at, r.contract_number, contract_lines_status
FROM incidents i
JOIN device_readings r
  ON serial = upper(trim(current_serial_number, ' ')) AND collection_date <= i.incdt_creation_date
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY recency) = 1
    AND contract_lines_status IS DISTINCT FROM 'ACTIVE'
