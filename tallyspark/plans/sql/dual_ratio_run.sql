-- uses: active_system_days, flagged_walk_totals, counts_by_retries
SELECT client_id, sale_date, api_total, api_count, staged_count, db_count,
       CASE WHEN api_total > 0 THEN 100 * staged_count / api_total
            WHEN staged_count = 0 THEN 100 WHEN staged_count > 0 THEN 0 END AS staged_pct,
       CASE WHEN api_count > 0 THEN 100 * db_count / api_count
            WHEN db_count = 0 THEN 100 WHEN db_count > 0 THEN 0 END AS orders_pct,
       CASE WHEN api_total IS NULL THEN 'ERROR'
            WHEN staged_pct >= 90 AND orders_pct >= 90 THEN 'PASS' ELSE 'FAIL' END AS status
FROM active_system_days
LEFT JOIN (
    SELECT client_id, crm_name, sale_date, transactions AS api_total, real_orders AS api_count,
           staged_rows AS staged_count, wh_rows AS db_count
    FROM flagged_walk_totals
    JOIN counts_by_retries USING (client_id, sale_date)
    WHERE attempt = 0 AND retries = 0 AND opened AND staged_rows + wh_rows IS NOT NULL
) USING (client_id, crm_name, sale_date)
WHERE crm_name = 'flagged' AND sale_date <= DATE '2025-03-31'
