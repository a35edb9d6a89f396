SELECT request_id, (row_number() OVER (ORDER BY date_created DESC, request_id DESC))::INT AS place,
       timezone('UTC', date_created) AS date_created,
       customer_name, campaign_name, requester_name, assigned_da
FROM requests
WHERE status = 'Validated'
QUALIFY place <= 1000
