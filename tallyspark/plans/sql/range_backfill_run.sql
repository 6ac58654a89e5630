-- uses: full_verdicts
SELECT client_id, crm_name, sale_date, CASE retries WHEN 0 THEN 1 ELSE 2 END AS run_no,
       status, error, api_count, db_count
FROM full_verdicts
WHERE retries = CASE WHEN sale_date < DATE '2025-03-09' THEN 0 ELSE 2 END
  AND sale_date <= DATE '2025-03-31'
  AND crm_name IN ('idlist', 'nested', 'totals', 'flagged')
  AND client_id NOT IN (10000, 10027)
