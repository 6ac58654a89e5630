-- uses: trailing_verdicts
-- An exact half of a hundredth is a whole number plus 0.5 here, which a double holds exactly.
SELECT client_id, crm_name, strftime(sale_date, '%m/%d/%Y') AS report_date, client_name,
       api_count, drop_total, drop_total - drop_non_test AS drop_test, drop_non_test, db_count,
       wh_count, an_count, enriched_count,
       (round(COLUMNS('^hundredths_(.*)$'))::bigint * 0.01)::decimal(12, 2) AS '\1',
       status, error
FROM (
    SELECT *,
           10000 * drop_total / nullif(api_count, 0) AS hundredths_api_drop_pct,
           CASE WHEN drop_non_test + db_count > 0
                THEN 10000 * least(drop_non_test, db_count) / greatest(drop_non_test, db_count)
           END AS hundredths_drop_db_pct,
           CASE WHEN api_count + db_count = 0 THEN 10000
                WHEN crm_name = 'flagged' AND api_count > 0 THEN 10000 * db_count / api_count
                WHEN api_count + db_count > 0
                THEN 10000 * least(api_count, db_count) / greatest(api_count, db_count)
           END AS hundredths_api_db_pct,
           CASE WHEN wh_count + an_count = 0 THEN 10000
                WHEN wh_count + an_count > 0
                THEN 10000 * least(wh_count, an_count) / greatest(wh_count, an_count)
           END AS hundredths_sync_pct,
           CASE WHEN an_count + enriched_count = 0 THEN 10000
                WHEN an_count + enriched_count > 0
                THEN 10000 * least(an_count, enriched_count) / greatest(an_count, enriched_count)
           END AS hundredths_enriched_pct
    FROM trailing_verdicts
)
