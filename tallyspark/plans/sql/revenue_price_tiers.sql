-- uses: rolling_revenue_tiers
SELECT client_id, revenue, price_tier
FROM rolling_revenue_tiers
WHERE report_day = DATE '2025-04-01'
