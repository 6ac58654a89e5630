-- uses: active_tenants, revenue_price_tiers
SELECT * EXCLUDE (price_tier), price_tier,
       CASE WHEN order_revenue <= 10000 THEN 99
            WHEN order_revenue <= if(client_id = 30000, 100000, 50000) THEN 499
            WHEN order_revenue <= if(client_id = 10039, 1000000, 500000) THEN 1299
            WHEN order_revenue <= 3000000 THEN 2499
            ELSE 3999 END AS tier_by_orders
FROM (
    SELECT client_id, revenue,
           coalesce(sum(order_total) FILTER (is_real AND row_kind = 'order'), 0)::decimal(28, 2)
               AS order_revenue,
           coalesce(sum(order_total) FILTER (is_real AND row_kind <> 'order'), 0)::decimal(28, 2)
               AS alert_revenue,
           coalesce(sum(order_total) FILTER (NOT is_real), 0)::decimal(28, 2) AS test_revenue,
           price_tier
    FROM revenue_price_tiers
    JOIN active_tenants USING (client_id)
    LEFT JOIN (
        SELECT *, coalesce(is_test, 0) = 0 AND coalesce(is_exclude, 0) = 0 AS is_real
        FROM an_enriched
        WHERE kind = 'sale' AND is_approved AND row_kind IN ('order', 'alert_orphan', 'alert_event')
          AND report_date BETWEEN DATE '2025-03-02' AND DATE '2025-04-01'
    ) USING (client_id)
    WHERE NOT list_contains(offline, 'an_enriched')
    GROUP BY client_id, revenue, price_tier
)
