-- uses: serviceable_lines, listed_accounts
WITH quoted AS (
    SELECT request_id, coalesce(item_quantity, 1)::DECIMAL(20, 2) AS quantity,
           (SELECT min(snt) FROM price_list WHERE product_sku = product_id) AS basic,
           (SELECT min(sssnt) FROM price_list
            WHERE product_sku = product_id AND sspt_yorn = 'Y' AND eligible = 'Y'
              AND line.adjusted_category IN ('High', 'Mid')) AS upgrade
    FROM serviceable_lines line
    JOIN listed_accounts ON customer_id = account_id AND account_identifier = account_type
)
SELECT request_id, count(quantity) AS line_count,
       count(quantity) FILTER (basic IS NULL AND upgrade IS NULL) AS unpriced_lines,
       coalesce(sum(basic * quantity) FILTER (upgrade IS NULL), 0)::DOUBLE AS basic_usd,
       coalesce(sum(upgrade * quantity), 0)::DOUBLE AS upgrade_usd,
       coalesce(sum(coalesce(upgrade, basic) * quantity), 0)::DOUBLE AS total_opportunity_usd
FROM requests LEFT JOIN quoted USING (request_id)
WHERE status = 'Validated' AND op_status = 'In Process'
GROUP BY request_id
