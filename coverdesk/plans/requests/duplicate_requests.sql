-- uses: listed_accounts
WITH paired AS (
    SELECT request_id, account_id, account_type, lag(request_id) OVER asked AS previous_request_id,
           epoch_us(date_created) - epoch_us(lag(date_created) OVER asked) AS gap,
           coalesce(requester_name = lag(requester_name) OVER asked, false) AS same_requester
    FROM listed_accounts JOIN requests USING (request_id)
    WHERE regexp_full_match(account_id, '[0-9]+')
    WINDOW asked AS (PARTITION BY account_id, account_type ORDER BY date_created, request_id)
)
SELECT request_id, account_id, account_type, previous_request_id,
       (gap // 86400000000)::INT AS gap_days, same_requester
FROM paired
WHERE gap <= 90 * 86400000000
