-- uses: trailing_verdicts, active_system_days
SELECT *, CASE WHEN max(exit_code) OVER () > 0 THEN 'UNSTABLE' ELSE 'SUCCESS' END AS run_result
FROM (
    SELECT crm_name,
           count(DISTINCT client_id) AS tenant_count,
           count(*) FILTER (status = 'PASS') AS passed,
           count(*) FILTER (status = 'FAIL') AS failed,
           count(*) FILTER (status = 'ERROR') AS errors,
           count(DISTINCT client_id) FILTER (status <> 'PASS') AS tenants_affected,
           CASE WHEN crm_name NOT IN (SELECT crm_name FROM active_system_days) THEN 2
                WHEN bool_or(status <> 'PASS') THEN 1
                ELSE 0 END AS exit_code
    FROM (SELECT unnest(['idlist', 'nested', 'totals', 'flagged']) AS crm_name)
    LEFT JOIN trailing_verdicts USING (crm_name)
    GROUP BY crm_name
)
