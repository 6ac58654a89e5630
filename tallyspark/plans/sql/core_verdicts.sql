-- uses: counts_by_retries
WITH compared AS (
    SELECT *,
           crm_name = 'idlist' AND (api_count - drop_total
               > greatest(5, 0.01e0 * api_count + 1.65 * sqrt(0.01e0 * api_count))) IS TRUE AS is_short,
           CASE WHEN is_short THEN NULL
                WHEN crm_name = 'idlist' THEN rows_by_id
                WHEN crm_name = 'nested' THEN wh_non_test
                WHEN crm_name = 'totals' THEN staged_orders
                ELSE wh_rows END AS held,
           CASE WHEN crm_name = 'idlist' THEN drop_non_test ELSE api_count END AS sent,
           greatest(sent, held)::double AS r,
           CASE WHEN crm_name = 'flagged' THEN
                     CASE WHEN api_count IS NULL THEN 'Failed to fetch CRM transaction count'
                          WHEN staged_rows + held IS NULL THEN 'Failed to fetch database counts' END
                WHEN api_count IS NULL THEN 'Failed to fetch CRM order count'
                WHEN crm_name = 'idlist' AND drop_total IS NULL THEN 'Failed to fetch blob data'
                WHEN held IS NULL AND NOT is_short THEN 'Failed to fetch database order count'
           END AS error
    FROM counts_by_retries
)
SELECT client_id, crm_name, sale_date, retries, client_name, error, api_count, api_total,
       CASE WHEN is_short THEN 'API vs Blob' END AS step_failed,
       CASE WHEN crm_name = 'idlist' THEN drop_total END AS drop_total,
       CASE WHEN crm_name = 'idlist' AND NOT is_short THEN drop_non_test END AS drop_non_test,
       CASE WHEN crm_name = 'flagged' THEN staged_rows END AS staged_count,
       held AS db_count,
       CASE WHEN api_count + held = 0 THEN 100
            WHEN held IS NOT NULL THEN 100 * least(api_count, held) / greatest(api_count, held)
       END AS api_db_pct,
       CASE WHEN api_total > 0 THEN 100 * staged_rows / api_total
            WHEN staged_rows = 0 THEN 100 ELSE 0 END AS staged_pct,
       CASE WHEN api_count > 0 THEN 100 * held / api_count WHEN held = 0 THEN 100 ELSE 0 END
           AS orders_pct,
       CASE WHEN crm_name = 'flagged' THEN if(staged_pct >= 90 AND orders_pct >= 90, 'PASS', 'FAIL')
            WHEN abs(sent - held) <= greatest(5, 0.01 * r + 1.65 * sqrt(0.01 * r)) THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM compared
WHERE error IS NULL
UNION ALL BY NAME
SELECT client_id, crm_name, sale_date, retries, client_name, error, 'ERROR' AS status
FROM compared
WHERE error IS NOT NULL
