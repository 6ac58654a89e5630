-- uses: full_verdicts
SELECT *
FROM full_verdicts
WHERE retries = 2
  AND sale_date BETWEEN DATE '2025-03-02' AND DATE '2025-03-31'
  AND crm_name IN ('idlist', 'nested', 'totals', 'flagged')
  AND client_id NOT IN (10000, 10027)
