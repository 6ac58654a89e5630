-- uses: active_system_days, api_retry_collapse, drop_daily_totals, drop_ids_in_warehouse, staging_daily_counts, store_counts
-- Every count of every tenant day, once for a run without retries and once for a run with two.
SELECT client_id, crm_name, sale_date, retries, client_name, api_count, api_total,
       drop_total, drop_non_test, wh_rows, wh_non_test, wh_count, an_count, enriched_count,
       CASE WHEN wh_rows IS NOT NULL THEN db_count END AS rows_by_id,
       CASE WHEN NOT list_contains(offline, 'wh_transactions') THEN coalesce(row_count, 0) END
           AS staged_rows,
       CASE WHEN staged_rows IS NOT NULL THEN coalesce(order_rows, 0) END AS staged_orders
FROM (SELECT *, unnest([0, 2]) AS retries FROM active_system_days)
LEFT JOIN (
    SELECT client_id, crm_name, sale_date, 2 AS retries, api_count, api_total FROM api_retry_collapse
    UNION ALL
    SELECT client_id, crm_name, sale_date, 0, api_count, api_total FROM api_attempts WHERE attempt = 0
) USING (client_id, crm_name, sale_date, retries)
LEFT JOIN drop_daily_totals USING (client_id, sale_date)
LEFT JOIN drop_ids_in_warehouse USING (client_id, sale_date)
LEFT JOIN staging_daily_counts USING (client_id, crm_name, sale_date)
JOIN store_counts USING (client_id, sale_date)
