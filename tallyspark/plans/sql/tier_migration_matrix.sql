-- uses: reviewed_accounts
SELECT current_tier, price_tier AS new_tier, count(*) AS subscriptions,
       count(DISTINCT client_id) AS tenant_count,
       sum(price_tier - current_price)::decimal(28, 2) AS fee_change
FROM reviewed_accounts
WHERE status = 'active' AND current_price IS NOT NULL
GROUP BY ALL
