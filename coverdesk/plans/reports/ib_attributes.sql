-- uses: pending_links, pending_lines
WITH assets AS (
    SELECT request_id, sum(coalesce(asset_list_amount, 0)) AS everything,
           sum(coalesce(asset_list_amount, 0)) FILTER (coverage = 'COVERED') AS covered
    FROM asset_coverage
    JOIN pending_links ON customer_id = account_id AND account_identifier = account_type
    GROUP BY request_id
), renewals AS (
    SELECT request_id, contract_line_end_quarter AS major_renewal,
           sum(coalesce(annual_extended_contract_line_list_usd_amount, 0)) AS amount
    FROM pending_lines
    WHERE major_renewal IS NOT NULL
    GROUP BY request_id, major_renewal
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY amount DESC, major_renewal) = 1
)
SELECT request_id, covered::DOUBLE AS ib_value,
       CASE WHEN everything != 0 THEN 100 * covered / everything WHEN covered = 0 THEN 0 END
           AS coverage_pct,
       major_renewal
FROM assets LEFT JOIN renewals USING (request_id)
WHERE covered IS NOT NULL
