-- uses: dated_lines
WITH placed AS (
    SELECT customer_id, account_identifier, coalesce(asset_list_amount, 0) AS amount,
           CASE WHEN support_end IS NULL THEN 'unreadable' WHEN ended THEN 'ended'
                WHEN support_end < TIMESTAMP '2025-03-05' THEN '1y'
                WHEN support_end < TIMESTAMP '2027-03-05' THEN '3y' ELSE 'later' END AS horizon
    FROM dated_lines
    WHERE customer_id IS NOT NULL AND account_identifier IS NOT NULL
)
SELECT customer_id, account_identifier,
       sum(if(horizon = 'ended', amount, 0))::DOUBLE AS ended_value,
       sum(if(horizon = '1y', amount, 0))::DOUBLE AS within_1y_value,
       sum(if(horizon = '3y', amount, 0))::DOUBLE AS within_3y_value,
       sum(if(horizon = 'later', amount, 0))::DOUBLE AS later_value,
       sum(if(horizon = 'unreadable', amount, 0))::DOUBLE AS unreadable_value
FROM placed
GROUP BY ALL
