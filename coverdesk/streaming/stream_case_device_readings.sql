-- uses: device_readings
SELECT DISTINCT incident_id, serial, timezone('UTC', c.incdt_creation_date) AS incdt_creation_date,
       timezone('UTC', r.collection_date) AS collection_date,
       if(r.collection_date < c.incdt_creation_date, 'before', 'after') AS phase
FROM support_cases c JOIN device_readings r ON serial = upper(trim(current_serial_number, ' '))
WHERE abs(epoch_us(r.collection_date) - epoch_us(c.incdt_creation_date)) <= 168 * 3600000000
