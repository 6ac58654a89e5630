-- uses: api_attempts
SELECT client_id, crm_name, sale_date, attempt,
       count(*) OVER (PARTITION BY client_id, crm_name, sale_date) AS attempts_landed,
       api_count, api_total
FROM api_attempts
WHERE attempt IN (0, 1, 2)
QUALIFY row_number() OVER (
    PARTITION BY client_id, crm_name, sale_date
    ORDER BY api_count IS NULL, CASE WHEN api_count IS NULL THEN -attempt ELSE attempt END
) = 1
