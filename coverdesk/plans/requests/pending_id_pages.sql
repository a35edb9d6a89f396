-- uses: listed_accounts, pending
WITH paged AS (
    SELECT DISTINCT account_type, account_id,
           (dense_rank() OVER (PARTITION BY account_type ORDER BY account_id) + 999) // 1000 AS page
    FROM listed_accounts SEMI JOIN pending USING (request_id)
)
SELECT account_type, page, string_agg(account_id, ',' ORDER BY account_id) AS id_list,
       count(*) AS id_count
FROM paged
GROUP BY ALL
