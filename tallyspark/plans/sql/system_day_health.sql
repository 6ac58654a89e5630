-- uses: trailing_verdicts
SELECT *, failed + errors > usual_bad + 3 * sqrt(usual_bad) AND failed + errors >= 3 AS is_shared
FROM (
    SELECT *, avg(failed + errors) OVER (PARTITION BY crm_name) AS usual_bad
    FROM (
        SELECT crm_name, sale_date, count(*) FILTER (status = 'PASS') AS passed,
               count(*) FILTER (status = 'FAIL') AS failed,
               count(*) FILTER (status = 'ERROR') AS errors
        FROM trailing_verdicts
        GROUP BY ALL
    )
)
