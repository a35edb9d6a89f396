SELECT wanted.request_id, r.request_id IS NOT NULL AS found,
       timezone('UTC', date_created) AS date_created, customer_name, id_type, status, assigned_da
FROM (SELECT DISTINCT request_id FROM tracker_calls) wanted
LEFT JOIN requests r ON r.request_id = wanted.request_id
