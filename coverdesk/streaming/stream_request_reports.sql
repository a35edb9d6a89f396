-- uses: pending, listed_accounts
WITH lines AS (
    SELECT request_id, count(*) AS n, sum(asset_list_amount) AS worth
    FROM installed_base
    JOIN listed_accounts ON customer_id = account_id AND account_identifier = account_type
    GROUP BY request_id
), readings AS (
    SELECT request_id, count(*) AS n
    FROM telemetry JOIN listed_accounts ON id = account_id AND account_identifier = account_type
    GROUP BY request_id
)
SELECT request_id, coalesce(lines.n, 0) AS installed_base_rows,
       coalesce(readings.n, 0) AS telemetry_rows, coalesce(worth, 0)::DOUBLE AS asset_value,
       CASE WHEN lines.n IS NULL THEN 'No Report' WHEN readings.n IS NULL THEN 'Lite'
            ELSE 'Prime' END AS package_type
FROM pending LEFT JOIN lines USING (request_id) LEFT JOIN readings USING (request_id)
