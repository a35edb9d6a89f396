-- uses: account_neighbours, listed_accounts
WITH RECURSIVE walks(request_id, customer_id, account_identifier, steps) AS (
    SELECT request_id, account_id, account_type, 0
    FROM listed_accounts JOIN requests USING (request_id)
    WHERE status = 'Validated'
    UNION
    SELECT request_id, next_id, next_type, steps + 1
    FROM walks JOIN account_neighbours USING (customer_id, account_identifier)
    WHERE steps < 3
)
SELECT request_id, customer_id, account_identifier, min(steps) AS distance
FROM walks
GROUP BY ALL
HAVING distance > 0
