SELECT (3 - bit_count(grouping(sales_level_2, business_entity_name, product_family)))::INT AS depth,
       sales_level_2, business_entity_name, product_family,
       count(DISTINCT (customer_id, account_identifier))
           FILTER (customer_id IS NOT NULL AND account_identifier IS NOT NULL) AS account_count,
       count(*) AS line_count, coalesce(sum(asset_list_amount), 0)::DOUBLE AS asset_value,
       coalesce(sum(asset_list_amount) FILTER (coverage = 'COVERED'), 0)::DOUBLE AS covered_value,
       100 * covered_value / nullif(asset_value, 0) AS coverage_pct
FROM installed_base
GROUP BY ROLLUP (sales_level_2, business_entity_name, product_family)
