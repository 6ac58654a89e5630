SELECT table_name, client_id, problem, count(*) AS row_count,
       count(DISTINCT nullif(order_id, '')) AS order_count
FROM (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM tenants AS t WHERE t.client_id = r.client_id) THEN 'unknown_tenant'
                WHEN coalesce(order_id, '') = '' THEN 'no_order_id'
                WHEN NOT EXISTS (
                    FROM wh_orders AS w WHERE w.client_id = r.client_id AND w.order_id = r.order_id
                ) THEN 'unknown_order' END AS problem
    FROM (
        SELECT 'wh_transactions' AS table_name, client_id, order_id FROM wh_transactions
        UNION ALL SELECT 'an_orders', client_id, order_id FROM an_orders
        UNION ALL SELECT 'an_enriched', client_id, order_id FROM an_enriched
        UNION ALL SELECT 'dispute_events', client_id, order_id FROM dispute_events
    ) AS r
)
WHERE problem IS NOT NULL
GROUP BY ALL
