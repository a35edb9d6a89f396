-- uses: pending_lines
WITH upgradable AS (
    SELECT request_id, coalesce(annualized_extended_contract_line_list_usd_amount, 0) AS today,
           coalesce(success_tracks_pricing_l2, 0) AS level2
    FROM pending_lines
    WHERE coverage = 'COVERED' AND product_id IS NOT NULL AND adjusted_category IN ('High', 'Mid')
      AND level2 > today AND success_track_yorn IS DISTINCT FROM 'N'
      AND coalesce(contract_type, '') NOT IN ('L1NB3', 'L1NB5', 'L1NBD', 'L1SWT', 'L24H3', 'L24H5',
                                              'L24HR', 'L2NB3', 'L2NB5', 'L2NBD', 'L2SWT')
), totals AS (
    SELECT request_id, [sum(today), sum(level2)] AS sums FROM upgradable GROUP BY request_id
), rounded AS (
    SELECT request_id, [if(abs(x) % 2 = 0.5, trunc(x), round(x))::BIGINT FOR x IN sums] AS whole
    FROM totals
)
SELECT request_id, whole[1] AS current_value, len(whole[1]::VARCHAR)::INT AS current_length,
       whole[2] AS level2_value, len(whole[2]::VARCHAR)::INT AS level2_length
FROM rounded
