-- uses: core_verdicts, analytics_sync_check, enrichment_check
SELECT c.* EXCLUDE (status), c.status AS core_status,
       CASE WHEN c.status = 'ERROR' THEN 'ERROR'
            WHEN c.status = 'PASS' AND sync_pass AND enrichment_pass THEN 'PASS'
            ELSE 'FAIL' END AS status,
       wh_count, s.an_count, enriched_count, sync_pass, enrichment_pass
FROM core_verdicts AS c
LEFT JOIN analytics_sync_check AS s
    ON s.client_id = c.client_id AND s.sale_date = CASE WHEN c.error IS NULL THEN c.sale_date END
LEFT JOIN enrichment_check AS e ON e.client_id = s.client_id AND e.sale_date = s.sale_date
