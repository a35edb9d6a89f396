-- uses: listed_accounts
WITH spellings AS (
    SELECT customer_id, customer_name, count(customer_name) AS uses
    FROM asset_coverage
    WHERE account_identifier = 'CAV'
      AND customer_id IN (SELECT account_id FROM listed_accounts WHERE account_type = 'CAV')
    GROUP BY ALL
)
SELECT customer_id AS cav_id,
       coalesce(first(customer_name ORDER BY uses DESC, customer_name), '') AS cav_name,
       count(customer_name) AS spelling_count
FROM spellings
GROUP BY customer_id
