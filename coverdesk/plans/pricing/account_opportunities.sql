-- uses: baseline_opportunity, support_opportunity, track_opportunity
SELECT customer_id, account_identifier,
       coalesce(opportunity_kusd * 1000, 0)::DECIMAL(28, 2) AS baseline_usd,
       coalesce(s.opportunity_usd, 0)::DECIMAL(28, 2) AS support_usd,
       coalesce(t.opportunity_usd, 0)::DECIMAL(28, 2) AS track_usd,
       baseline_usd + support_usd + track_usd AS total_usd
FROM baseline_opportunity
FULL JOIN support_opportunity s USING (customer_id, account_identifier)
FULL JOIN track_opportunity t USING (customer_id, account_identifier)
