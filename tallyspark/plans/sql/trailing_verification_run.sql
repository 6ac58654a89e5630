-- uses: trailing_verdicts
SELECT client_id, crm_name, sale_date, status, core_status, error, api_count, drop_total,
       drop_non_test, db_count, wh_count, an_count, enriched_count, sync_pass, enrichment_pass
FROM trailing_verdicts
