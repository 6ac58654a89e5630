-- uses: active_tenant_days, billable_rows
SELECT *, lag(price_tier) OVER (PARTITION BY client_id ORDER BY report_day) AS previous_tier
FROM (
    SELECT *,
           CASE WHEN revenue <= 10000 THEN 99
                WHEN revenue <= if(client_id = 30000, 100000, 50000) THEN 499
                WHEN revenue <= if(client_id = 10039, 1000000, 500000) THEN 1299
                WHEN revenue <= 3000000 THEN 2499
                ELSE 3999 END AS price_tier
    FROM (
        SELECT d.client_id, sale_date AS report_day,
               coalesce(sum(order_total) FILTER (NOT list_contains(offline, 'an_enriched')), 0)
                   ::decimal(28, 2) AS revenue
        FROM active_tenant_days AS d
        LEFT JOIN billable_rows AS b
            ON b.client_id = d.client_id AND report_date BETWEEN sale_date - 30 AND sale_date
        GROUP BY d.client_id, sale_date
    )
)
