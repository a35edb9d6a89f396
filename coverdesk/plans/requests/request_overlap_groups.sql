-- uses: listed_accounts
WITH RECURSIVE usable AS (
    FROM listed_accounts WHERE regexp_full_match(account_id, '[0-9]+')
), reached(request_id, other) AS (
    SELECT request_id, request_id FROM requests
    UNION
    SELECT reached.request_id, b.request_id
    FROM reached
    JOIN usable a ON a.request_id = reached.other
    JOIN usable b USING (account_id, account_type)
), members AS (
    SELECT request_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
), accounts AS (
    SELECT group_id, count(DISTINCT account_id) AS account_count
    FROM members LEFT JOIN usable USING (request_id)
    GROUP BY ALL
)
SELECT request_id, group_id, group_size, account_count FROM members JOIN accounts USING (group_id)
