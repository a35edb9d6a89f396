-- uses: pending_links
SELECT request_id * 4 AS report_key, request_id, coverage,
       coalesce(COLUMNS(['asset_list_amount', 'annual_contract_line_net_usd_amount',
                         'contract_line_net_price_usd']), 0)::DOUBLE
FROM asset_coverage
JOIN pending_links ON customer_id = account_id AND account_identifier = account_type
