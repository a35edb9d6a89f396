WITH evidence AS (
    SELECT customer_id, account_identifier, product_id, coalesce(item_quantity, 0) AS quantity
    FROM installed_base
    UNION ALL BY NAME
    SELECT id AS customer_id, account_identifier, product_id,
           coalesce(upper(trim(serial_number, ' ')), '') AS serial
    FROM telemetry
)
SELECT customer_id, e.account_identifier, e.product_id,
       coalesce(sum(quantity), 0)::DOUBLE AS recorded_quantity,
       count(DISTINCT serial) FILTER (serial NOT IN ('', 'N/A')) AS seen_devices,
       CASE WHEN count(quantity) = 0 THEN 'not_on_record' WHEN count(serial) = 0 THEN 'not_seen'
            WHEN seen_devices > recorded_quantity THEN 'more_seen'
            WHEN seen_devices < recorded_quantity THEN 'fewer_seen' ELSE 'equal' END AS finding
FROM evidence e
SEMI JOIN telemetry t ON t.id = customer_id AND t.account_identifier = e.account_identifier
WHERE e.product_id IS NOT NULL
GROUP BY customer_id, e.account_identifier, e.product_id
