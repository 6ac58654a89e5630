-- uses: trailing_verdicts
-- The tiny term keeps an exact half that a double holds slightly too low from being rounded down.
SELECT client_id, crm_name, sale_date,
       (row_number() OVER (PARTITION BY client_id, crm_name ORDER BY sale_date))::int AS line_no,
       strftime(sale_date, '%m/%d/%Y') || ' — ' || CASE
           WHEN status = 'ERROR' THEN 'ERROR: ' || error
           WHEN crm_name = 'flagged' THEN concat(
               'API total ', api_total, ' → staged ', staged_count,
               ' (', round(staged_pct + 1e-10, 2), '%), API orders ', api_count,
               ' → orders ', db_count, ' (', round(orders_pct + 1e-10, 2), '%)')
           WHEN db_count IS NULL THEN concat('API ', api_count, ' — FAIL')
           WHEN crm_name = 'idlist' THEN concat(
               'API ', api_count, ', blob ', drop_total, ' (non-test ', drop_non_test, '), DB ',
               db_count, ' (Δ', abs(drop_non_test - db_count), ')')
           ELSE concat('API ', api_count, ' vs DB ', db_count, ' (Δ', abs(api_count - db_count),
                       ', ', round(api_db_pct + 1e-10, 2), '%)')
       END AS line
FROM trailing_verdicts
WHERE status <> 'PASS'
