WITH quarters AS (
    SELECT customer_id, account_identifier, contract_line_end_quarter AS quarter,
           count(DISTINCT contract_number) AS contract_count,
           sum(coalesce(annual_extended_contract_line_list_usd_amount, 0)) AS due
    FROM installed_base
    WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL AND coverage = 'COVERED'
      AND regexp_full_match(contract_line_end_quarter, '\d{4}Q[1-4]')
    GROUP BY ALL
)
SELECT * EXCLUDE (due), due::DOUBLE AS amount,
       (sum(due) OVER (account ORDER BY quarter))::DOUBLE AS running_amount,
       due / nullif(sum(due) OVER account, 0) AS share,
       row_number() OVER (account ORDER BY due DESC, quarter) = 1 AS is_peak
FROM quarters
WINDOW account AS (PARTITION BY customer_id, account_identifier)
