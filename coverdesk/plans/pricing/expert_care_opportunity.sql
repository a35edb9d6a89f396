WITH rated AS (
    SELECT customer_id, account_identifier,
           coalesce(annualized_extended_contract_line_list_usd_amount, 0)::DECIMAL(28, 2) AS amount,
           coalesce(
               (SELECT min(rate) FROM expert_care_rates r
                WHERE upper(trim(r.product_family, ' ')) = upper(trim(l.product_family, ' '))),
               (SELECT min(rate) FROM expert_care_rates r
                WHERE r.product_family IS NULL AND r.adjusted_category = l.adjusted_category)
           ) AS rate
    FROM installed_base l
    WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL AND coverage = 'COVERED'
)
SELECT customer_id, account_identifier, count(*) AS line_count, sum(amount) / 1000 AS contract_kusd,
       sum(amount * rate) / 1000 AS opportunity_kusd,
       if(opportunity_kusd < 0, 'Negative Value', 'Correct') AS sign_check
FROM rated
WHERE rate IS NOT NULL
GROUP BY customer_id, account_identifier
