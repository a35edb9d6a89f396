SELECT customer_id, customer_name, coverage,
       trunc(coalesce(item_quantity, 0))::BIGINT AS item_quantity,
       coalesce(COLUMNS('_amount$|_usd$'), 0)::DOUBLE, account_identifier
FROM asset_coverage
