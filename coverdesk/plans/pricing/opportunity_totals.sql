-- uses: line_gains
WITH sales AS (
    SELECT sale, if(sum(gain) % 0.2 = 0.05, trunc(sum(gain), 1), round(sum(gain), 1)) AS rounded,
           if(sale = 'baseline', sum(gain), rounded::DECIMAL(38, 4)) AS usd
    FROM line_gains
    GROUP BY sale
)
SELECT (sum(usd) FILTER (sale = 'baseline'))::DOUBLE AS baseline_usd,
       (sum(usd) FILTER (sale = 'support'))::DOUBLE AS support_usd,
       (sum(usd) FILTER (sale = 'track'))::DOUBLE AS track_usd,
       coalesce(sum(usd), 0)::DOUBLE AS total_usd
FROM sales
