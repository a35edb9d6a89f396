-- uses: family_bands
SELECT id, account_identifier, serial_number, timezone('UTC', collection_date) AS collection_date,
       product_id, t.product_family, product_sku IS NOT NULL AS priced, sntp::DOUBLE AS basic_sntp,
       sssnt::DOUBLE AS support_sssnt, sssnp::DOUBLE AS support_sssnp,
       l1nbd::DOUBLE AS track_l1nbd, l2nbd::DOUBLE AS track_l2nbd, family_band
FROM telemetry t
LEFT JOIN family_bands USING (product_family)
LEFT JOIN price_list ON product_sku = product_id
