WITH partners AS (
    SELECT translate(trim(channel_partner_name, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS partner,
           business_entity_name, count(*) AS line_count, sum(contract_line_list_price_usd) AS listed,
           sum(contract_line_net_price_usd) AS net
    FROM installed_base
    WHERE coverage = 'COVERED' AND partner != '' AND contract_line_list_price_usd > 0
      AND contract_line_net_price_usd IS NOT NULL
    GROUP BY ALL
)
SELECT partner, business_entity_name, line_count, listed::DOUBLE AS list_value,
       net::DOUBLE AS net_value, 100 * (listed - net) / listed AS discount_pct,
       100 * sum(listed - net) OVER market / sum(listed) OVER market AS market_discount_pct
FROM partners
WINDOW market AS (PARTITION BY business_entity_name)
