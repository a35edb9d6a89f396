-- Compares every name with every other, which is affordable on test data only.
WITH typed AS (
    SELECT request_id, lower(regexp_replace(customer_name, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM requests
    WHERE coalesce(id_type, '') NOT IN ('SAV ID', 'GU ID', 'CAV ID', 'CR Party ID')
), known AS (
    SELECT DISTINCT customer_id, account_identifier,
           lower(regexp_replace(customer_name, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM installed_base
    WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL
)
SELECT request_id, customer_id, account_identifier,
       min(levenshtein(typed.name, known.name))::INT AS distance
FROM typed JOIN known ON levenshtein(typed.name, known.name) <= 1
WHERE len(typed.name) >= 8 AND len(known.name) >= 8
GROUP BY ALL
