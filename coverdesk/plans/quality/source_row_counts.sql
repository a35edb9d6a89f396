-- uses: listed_accounts, account_cases
SELECT account_id, account_type,
       (SELECT count(*) FROM installed_base WHERE coverage = 'NOT COVERED'
        AND customer_id = account_id AND account_identifier = account_type) AS uncovered_rows,
       (SELECT count(contract_number) FROM installed_base
        WHERE customer_id = account_id AND account_identifier = account_type) AS contract_rows,
       (SELECT count(*) FROM asset_coverage
        WHERE customer_id = account_id AND account_identifier = account_type) AS coverage_rows,
       (SELECT count(*) FROM telemetry
        WHERE id = account_id AND account_identifier = account_type) AS appliance_rows,
       (SELECT count(*) FROM account_cases c
        WHERE c.account_id = a.account_id AND c.account_type = a.account_type) AS case_rows
FROM (SELECT DISTINCT account_id, account_type FROM listed_accounts) a
