-- uses: trailing_verdicts
SELECT ['tenant', 'system', 'all'][1 + grouping(crm_name) + grouping(client_id)] AS level,
       crm_name, client_id,
       count(*) FILTER (status = 'PASS') AS passed,
       count(*) FILTER (status = 'FAIL') AS failed,
       count(*) FILTER (status = 'ERROR') AS errors,
       failed + errors > 0 AS needs_attention
FROM trailing_verdicts
GROUP BY ROLLUP (crm_name, client_id)
