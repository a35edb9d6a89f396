WITH products AS (
    SELECT product_id, count(*) AS line_count
    FROM installed_base
    WHERE product_id IS NOT NULL
    GROUP BY product_id
), quotes AS (
    FROM (FROM products LEFT JOIN price_list ON product_sku = product_id)
    UNPIVOT INCLUDE NULLS (price FOR service_code IN (
        snt, snte, sntp, s2p, c2p, c4p, c4s, cs, snc, sw, sssnt, sssne, sssnp, sss2p, ssc2p, ssc4p,
        ssc4s, sscs, ssdr5, ssdr7, sssnc, ssnco, sssw, ecmus, l1nbd, l1swt, l2nbd, l2swt))
)
SELECT product_id, service_code,
       CASE WHEN count(product_sku) = 0 THEN 'not_listed' WHEN count(price) = 0 THEN 'no_price'
            ELSE 'conflict' END AS problem,
       min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price, line_count
FROM quotes
GROUP BY product_id, service_code, line_count
HAVING count(DISTINCT price) != 1
