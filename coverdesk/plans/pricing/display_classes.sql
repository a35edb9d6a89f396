-- uses: dated_lines
SELECT customer_id, account_identifier,
       CASE WHEN ended AND covered_line_status IS DISTINCT FROM 'TERMINATED' AND eligible = 'Y'
                 AND coverage = 'NOT COVERED' THEN 'Uncovered Opportunity'
            WHEN eligible = 'Y' AND coverage = 'COVERED' THEN 'Covered Opportunity'
            ELSE 'Uncovered IB to be Excluded' END AS display_class,
       count(*) AS line_count,
       sum(coalesce(default_service_list_price_usd, 0))::DOUBLE AS service_list_price
FROM dated_lines
WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL
GROUP BY ALL
