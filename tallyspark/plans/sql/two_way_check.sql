-- uses: core_verdicts
SELECT client_id, crm_name, sale_date, status, error, api_count, db_count, api_db_pct
FROM core_verdicts
WHERE retries = 2 AND crm_name IN ('nested', 'totals')
