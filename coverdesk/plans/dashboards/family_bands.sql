-- The band that most of a product family's price list rows have.
SELECT product_family, adjusted_category AS family_band
FROM price_list
WHERE adjusted_category IS NOT NULL
GROUP BY product_family, adjusted_category
QUALIFY row_number() OVER (PARTITION BY product_family ORDER BY count(*) DESC, family_band) = 1
