-- The requests that await their report.
SELECT *
FROM requests
WHERE date_created > TIMESTAMPTZ '2021-08-01 00:00:00+00' AND oa_url IS NULL
  AND status IN ('Validated', 'QA Approved', 'Review required') AND campaign_name != 'SAVM'
