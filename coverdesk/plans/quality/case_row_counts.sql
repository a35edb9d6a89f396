-- uses: listed_accounts, account_cases
SELECT account_id AS customer_id, if(account_type = 'CR', 'GU', account_type) AS account_identifier,
       if(account_type = 'CR', 'party_id', 'id') AS matched_on, count(*) AS num_rows
FROM account_cases SEMI JOIN listed_accounts USING (account_id, account_type)
GROUP BY ALL
