-- uses: pending_links
SELECT request_id * 4 AS report_key, request_id, cx_usecase_name, max_lifecycle_stage_name,
       customer_max_life_cycle_stage
FROM lifecycle_stages
JOIN pending_links ON customer_id = account_id AND customer_identifier = account_type
