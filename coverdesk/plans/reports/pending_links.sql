-- uses: listed_accounts, pending
-- Each account that a pending request lists, with all pending requests that list its id.
WITH listed AS (FROM listed_accounts SEMI JOIN pending USING (request_id))
SELECT DISTINCT own.request_id, own.account_type AS request_type, account_id, anyone.account_type
FROM listed own JOIN listed anyone USING (account_id)
