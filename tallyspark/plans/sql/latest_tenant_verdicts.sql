-- uses: trailing_verdicts
SELECT client_id, sale_date, bool_and(status = 'PASS') AS is_verified
FROM trailing_verdicts
GROUP BY client_id, sale_date
QUALIFY sale_date = max(sale_date) OVER (PARTITION BY client_id)
