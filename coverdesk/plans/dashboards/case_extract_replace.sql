SELECT flag, coalesce(id, '') AS id, coalesce(incident_number, '') AS incident_number,
       coalesce(try_cast(COLUMNS('_severity_int$') AS INT), 0),
       timezone('UTC', COLUMNS(['incdt_creation_date', 'closed_date'])),
       if(NOT isnan(sr_time_to_close_days_cnt), sr_time_to_close_days_cnt, 0)
           AS sr_time_to_close_days_cnt,
       coalesce(bug_cnt, '') AS bug_cnt, coalesce(COLUMNS(['contract_number', 'party_id']), 0),
       coalesce(COLUMNS(['resolution_code', 'underlying_cause_description']), ''),
       timezone('UTC', data_extracted_date) AS data_extracted_date
FROM support_cases
