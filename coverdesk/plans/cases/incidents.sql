-- One row per incident.
SELECT *
FROM support_cases
QUALIFY row_number() OVER (PARTITION BY incident_id
                           ORDER BY data_extracted_date DESC NULLS LAST, flag) = 1
