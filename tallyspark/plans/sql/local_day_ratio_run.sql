-- uses: active_system_days, tenant_local_day_bounds, totals_api_transactions, store_counts
WITH first_attempt AS (
    SELECT * FROM page_walks
    WHERE crm_name = 'totals' AND attempt = 0 AND request IN ('SALE', 'AUTHORIZE') AND walked
), judged AS (
    SELECT client_id, sale_date, wh_rows AS db_count,
           (SELECT count(*) FROM totals_api_transactions AS t
            WHERE t.client_id = b.client_id AND created_at BETWEEN start_at AND end_at
              AND fetch_id IN (SELECT fetch_id FROM first_attempt)) AS api_count
    FROM tenant_local_day_bounds AS b
    JOIN store_counts USING (client_id, sale_date)
    SEMI JOIN (SELECT * FROM first_attempt WHERE request = 'SALE' AND page_no = 1 AND NOT refused)
        USING (client_id, sale_date)
    WHERE wh_rows IS NOT NULL
)
SELECT client_id, sale_date, api_count, db_count,
       CASE WHEN api_count > 0 THEN 100 * db_count / api_count
            WHEN db_count = 0 THEN 100 WHEN db_count > 0 THEN 0 END AS match_pct,
       CASE WHEN match_pct >= 90 THEN 'PASS' WHEN match_pct < 90 THEN 'FAIL' ELSE 'ERROR' END AS status
FROM active_system_days
LEFT JOIN judged USING (client_id, sale_date)
WHERE crm_name = 'totals' AND sale_date <= DATE '2025-03-31'
