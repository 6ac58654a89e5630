-- uses: trailing_verdicts
-- Percentages are whole tenths, rounded half up in integer arithmetic straight from the counts.
SELECT client_id::text AS client_id, crm_name, strftime(sale_date, '%m/%d/%Y') AS report_date,
       coalesce(left(client_name, 20), '-') AS client_name,
       coalesce(COLUMNS('_count$|^drop_(total|test|non_test)$')::text, '-'),
       coalesce(((2000 * COLUMNS('_pct$')[1] + COLUMNS('_pct$')[2]) // (2 * COLUMNS('_pct$')[2])
                 * 0.1) || '%', '-'),
       status, coalesce(error, '-') AS error
FROM (
    SELECT client_id, crm_name, sale_date, client_name, api_count, drop_total,
           drop_total - drop_non_test AS drop_test, drop_non_test, db_count, wh_count, an_count,
           enriched_count, status, error,
           CASE WHEN api_count <> 0 THEN [drop_total, api_count] END AS api_drop_pct,
           CASE WHEN drop_non_test + db_count > 0 THEN list_sort([drop_non_test, db_count])
           END AS drop_db_pct,
           CASE WHEN api_count + db_count = 0 THEN [1, 1]
                WHEN crm_name = 'flagged' AND api_count > 0 THEN [db_count, api_count]
                WHEN api_count + db_count > 0 THEN list_sort([api_count, db_count])
           END AS api_db_pct,
           CASE WHEN wh_count + an_count = 0 THEN [1, 1]
                WHEN wh_count + an_count > 0 THEN list_sort([wh_count, an_count])
           END AS sync_pct,
           CASE WHEN an_count + enriched_count = 0 THEN [1, 1]
                WHEN an_count + enriched_count > 0 THEN list_sort([an_count, enriched_count])
           END AS enriched_pct
    FROM trailing_verdicts
)
