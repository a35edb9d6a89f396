-- uses: account_neighbours
WITH RECURSIVE reached(label, customer_id, account_identifier) AS (
    SELECT DISTINCT account_identifier || ':' || customer_id, customer_id, account_identifier
    FROM installed_base
    WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL
    UNION
    SELECT label, next_id, next_type
    FROM reached JOIN account_neighbours USING (customer_id, account_identifier)
), members AS (
    SELECT customer_id, account_identifier, min(label) AS family_id, count(*) AS family_size
    FROM reached
    GROUP BY ALL
), contracts AS (
    SELECT family_id, count(DISTINCT contract_number) FILTER (contract_number > 0) AS contract_count
    FROM members JOIN installed_base USING (customer_id, account_identifier)
    GROUP BY ALL
)
SELECT * FROM members JOIN contracts USING (family_id)
