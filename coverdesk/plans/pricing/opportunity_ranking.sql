-- uses: account_opportunities
WITH segments AS (
    SELECT customer_id, account_identifier, sales_level_2 AS segment
    FROM installed_base
    GROUP BY customer_id, account_identifier, sales_level_2
    QUALIFY row_number() OVER (PARTITION BY customer_id, account_identifier
                               ORDER BY count(sales_level_2) DESC, sales_level_2) = 1
)
SELECT customer_id, account_identifier, segment,
       (row_number() OVER (PARTITION BY segment
                           ORDER BY total_usd DESC, customer_id, account_identifier))::INT AS place,
       COLUMNS('_usd$')::DOUBLE
FROM account_opportunities JOIN segments USING (customer_id, account_identifier)
QUALIFY place <= 20
