-- uses: subscription_facts, revenue_price_tiers, active_tenants
SELECT *,
       CASE WHEN NOT is_enrolled THEN 'not_enrolled'
            WHEN (next_payment_date BETWEEN '2025-04-02' AND '2025-04-04') IS NOT TRUE THEN 'not_due'
            WHEN status IS DISTINCT FROM 'active' THEN 'dunning'
            WHEN current_price IS NULL OR coalesce(item_id, '') = '' THEN 'no_price'
            WHEN current_tier = price_tier THEN 'unchanged'
            ELSE 'changed' END AS outcome
FROM (
    SELECT *, round_even(current_price::double, 0)::int AS current_tier,
           NOT list_contains(offline, 'an_enriched') AS revenue_available,
           EXISTS (FROM board_records AS b WHERE b.client_id = s.client_id AND new_pricing_model)
               AS is_enrolled
    FROM subscription_facts AS s
    JOIN revenue_price_tiers USING (client_id)
    JOIN active_tenants USING (client_id)
)
