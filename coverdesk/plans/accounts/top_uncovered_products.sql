WITH products AS (
    SELECT customer_id, account_identifier, product_id, sum(default_service_list_price_usd) AS worth,
           sum(coalesce(item_quantity, 0))::DOUBLE AS quantity
    FROM installed_base
    WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL AND product_id IS NOT NULL
      AND coverage = 'NOT COVERED'
    GROUP BY ALL
)
SELECT customer_id, account_identifier,
       (row_number() OVER (PARTITION BY customer_id, account_identifier
                           ORDER BY worth DESC, product_id))::INT AS place,
       product_id, worth::DOUBLE AS service_value, quantity
FROM products
WHERE worth > 0
QUALIFY place <= 5
