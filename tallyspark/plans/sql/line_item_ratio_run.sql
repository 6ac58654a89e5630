-- uses: active_system_days, nested_walk_totals, store_counts
SELECT client_id, sale_date, api_count, db_count,
       CASE WHEN api_count > 0 THEN 100 * db_count / api_count
            WHEN db_count = 0 THEN 100 WHEN db_count > 0 THEN 0 END AS match_pct,
       CASE WHEN match_pct >= 90 THEN 'PASS' WHEN match_pct < 90 THEN 'FAIL' ELSE 'ERROR' END AS status
FROM active_system_days
LEFT JOIN (
    SELECT client_id, sale_date, real_lines AS api_count, wh_non_test AS db_count
    FROM nested_walk_totals
    JOIN store_counts USING (client_id, sale_date)
    WHERE attempt = 0 AND opened AND wh_non_test IS NOT NULL
) USING (client_id, sale_date)
WHERE crm_name = 'nested' AND sale_date <= DATE '2025-03-31'
