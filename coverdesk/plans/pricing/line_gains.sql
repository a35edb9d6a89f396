-- uses: serviceable_lines, priced_lines
-- One row per line, price list row and offer that the line could be sold without a loss.
WITH upgradable AS (
    FROM priced_lines
    WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL AND coverage = 'COVERED'
      AND adjusted_category IN ('High', 'Mid')
)
SELECT customer_id, account_identifier, product_id, 'baseline' AS sale, 0 AS current_price,
       coalesce(snt, 0) AS gain
FROM serviceable_lines LEFT JOIN price_list ON product_sku = product_id
UNION ALL
SELECT customer_id, account_identifier, product_id, 'support', current_price,
       uplift_price - current_price
FROM upgradable
WHERE uplift_price >= current_price AND eligible = 'Y' AND convertsto IS NOT NULL
  AND offer IN ('Combined Services', 'Partner Support', 'Smartnet Total Care', 'SP Base',
                'TELEPRESENCE CUSTOMERS')
UNION ALL
SELECT customer_id, account_identifier, product_id, 'track', current_price,
       track_price - current_price
FROM upgradable
WHERE track_price >= current_price
  AND coalesce(contract_type, '') NOT IN ('L1NB3', 'L1NB5', 'L1NBD', 'L1SWT', 'L24H3', 'L24H5',
                                          'L24HR', 'L2NB3', 'L2NB5', 'L2NBD', 'L2SWT')
