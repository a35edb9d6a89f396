-- uses: dated_lines
-- The accounts' uncovered lines that can still be put under contract.
SELECT *
FROM dated_lines
WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL AND coverage = 'NOT COVERED'
  AND NOT ended
  AND coalesce(product_type, '') NOT IN ('APPLIANCE', 'CABLE', 'APPSWIND', 'POWER', 'DOC')
