-- uses: core_verdicts
SELECT client_id, sale_date, status, error, api_total, api_count, staged_count, db_count,
       staged_pct, orders_pct
FROM core_verdicts
WHERE retries = 2 AND crm_name = 'flagged'
