-- All pairs of accounts that share a contract, which is affordable on test data only.
WITH holdings AS (
    SELECT DISTINCT customer_id, account_identifier, contract_number
    FROM installed_base
    WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL AND contract_number > 0
)
SELECT DISTINCT a.customer_id, a.account_identifier, b.customer_id AS next_id,
       b.account_identifier AS next_type
FROM holdings a JOIN holdings b USING (contract_number)
