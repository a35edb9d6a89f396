-- uses: family_bands
SELECT * REPLACE (coalesce(sspt_list_price, 0)::DOUBLE AS sspt_list_price,
                  coalesce(item_qty, 0) AS item_qty, coalesce(list_price, 0)::DOUBLE AS list_price)
FROM ea_details LEFT JOIN family_bands USING (product_family)
