-- uses: active_tenant_days, warehouse_daily_counts, current_analytics_rows, enriched_sale_lines
SELECT client_id, sale_date,
       CASE WHEN NOT list_contains(offline, 'wh_orders') THEN coalesce(row_count, 0) END AS wh_rows,
       CASE WHEN wh_rows IS NOT NULL THEN coalesce(non_test_rows, 0) END AS wh_non_test,
       CASE WHEN wh_rows IS NOT NULL THEN coalesce(distinct_orders, 0) END AS wh_count,
       CASE WHEN NOT list_contains(offline, 'an_orders') THEN coalesce(a.n, 0) END AS an_count,
       CASE WHEN NOT list_contains(offline, 'an_enriched') THEN coalesce(e.n, 0) END AS enriched_count
FROM active_tenant_days
LEFT JOIN warehouse_daily_counts USING (client_id, sale_date)
LEFT JOIN (
    SELECT client_id, sale_date, count(DISTINCT order_id) AS n
    FROM current_analytics_rows WHERE is_real GROUP BY ALL
) AS a USING (client_id, sale_date)
LEFT JOIN (
    SELECT client_id, sale_date, count(DISTINCT order_id) AS n
    FROM enriched_sale_lines WHERE is_real GROUP BY ALL
) AS e USING (client_id, sale_date)
