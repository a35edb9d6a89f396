-- uses: listed_accounts, account_cases
WITH lines AS (
    SELECT request_id, count(*) FILTER (coverage = 'NOT COVERED') AS uncovered,
           sum(default_service_list_price_usd) FILTER (coverage = 'NOT COVERED') AS price,
           count(DISTINCT contract_number) AS contracts
    FROM installed_base
    JOIN listed_accounts ON customer_id = account_id AND account_identifier = account_type
    GROUP BY request_id
), assets AS (
    SELECT request_id, count(*) AS n
    FROM asset_coverage
    JOIN listed_accounts ON customer_id = account_id AND account_identifier = account_type
    GROUP BY request_id
), cases AS (
    SELECT request_id, count(*) AS n
    FROM account_cases JOIN listed_accounts USING (account_id, account_type)
    GROUP BY request_id
)
SELECT request_id, coalesce(uncovered, 0) AS uncovered_rows,
       coalesce(price, 0)::DOUBLE AS uncovered_list_price, coalesce(contracts, 0) AS contract_count,
       coalesce(assets.n, 0) AS coverage_rows, coalesce(cases.n, 0) AS case_rows,
       'https://reports.example.com/' || replace(customer_name, ' ', '') AS report_url
FROM requests
LEFT JOIN lines USING (request_id)
LEFT JOIN assets USING (request_id)
LEFT JOIN cases USING (request_id)
WHERE status = 'Validated' AND op_status = 'In Process'
