-- uses: core_verdicts
SELECT client_id, sale_date, status, error, step_failed, api_count, drop_total, drop_non_test,
       db_count, api_db_pct
FROM core_verdicts
WHERE retries = 2 AND crm_name = 'idlist'
