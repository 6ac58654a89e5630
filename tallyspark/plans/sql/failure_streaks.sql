-- uses: trailing_verdicts
SELECT client_id, crm_name, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*) FILTER (status = 'FAIL') AS failed_days,
       count(*) FILTER (status = 'ERROR') AS error_days,
       last_date = DATE '2025-03-31' AS is_open
FROM (
    SELECT *, count(*) FILTER (status = 'PASS')
                  OVER (PARTITION BY client_id, crm_name ORDER BY sale_date) AS passes_so_far
    FROM trailing_verdicts
)
WHERE status <> 'PASS'
GROUP BY client_id, crm_name, passes_so_far
