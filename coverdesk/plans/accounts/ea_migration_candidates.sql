WITH candidates AS (
    SELECT account_id, account_identifier, architecture FROM ea_eligibility
    WHERE 'Y' IN (ea_mig_elig_cust_id_flag, ea_mig_elig_cust_name_flag)
    EXCEPT
    SELECT account_id, account_identifier, architecture FROM ea_eligibility
    WHERE 'Y' IN (existing_ea_cust_id_flag, existing_ea_cust_name_flag)
)
SELECT account_id, account_identifier, architecture, count(DISTINCT product_id) AS product_count,
       coalesce(sum(item_qty), 0)::BIGINT AS item_qty,
       coalesce(sum(list_price), 0)::DOUBLE AS list_price,
       coalesce(sum(sspt_list_price), 0)::DOUBLE AS sspt_list_price
FROM candidates LEFT JOIN ea_details USING (account_id, account_identifier, architecture)
WHERE account_id IS NOT NULL AND account_identifier IS NOT NULL AND architecture IS NOT NULL
GROUP BY ALL
