-- The readings with a device and a time; recency 1 is a device's newest.
SELECT *, upper(trim(serial_number, ' ')) AS serial,
       row_number() OVER (PARTITION BY serial
                          ORDER BY collection_date DESC, updated_date DESC NULLS LAST,
                                   contract_number DESC NULLS LAST,
                                   contract_lines_status DESC NULLS LAST) AS recency
FROM telemetry
WHERE serial NOT IN ('', 'N/A') AND collection_date IS NOT NULL
