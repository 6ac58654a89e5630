-- uses: scheduled_all_crm_run, failure_digest_lines
WITH sections AS (
    SELECT crm_name, client_id,
           concat(E'\n\n<b>', coalesce(nullif(client_name, ''), '?'), '</b> (', client_id, '):',
                  string_agg(E'\n  • ' || line, '' ORDER BY line_no)) AS section
    FROM failure_digest_lines
    JOIN tenants USING (client_id)
    GROUP BY crm_name, client_id, client_name
), texts AS (
    SELECT crm_name,
           concat('<b>Weekly verification — ', crm_name, E'</b>\nRange: 03/02/2025 → 03/31/2025\n',
                  CASE WHEN tenants_affected = 0
                       THEN concat('All clear ✅ — ', tenant_count,
                                   ' client(s) × 30 day(s), 0 failures, 0 errors')
                       ELSE concat('Failures: ', failed, ' | Errors: ', errors,
                                   ' | Clients affected: ', tenants_affected) END,
                  (SELECT string_agg(section, '' ORDER BY client_id) FROM sections
                   WHERE sections.crm_name = run.crm_name)) AS whole
    FROM scheduled_all_crm_run AS run
    WHERE tenant_count > 0
)
SELECT crm_name, left(whole, 4000) AS message, length(whole) > 4000 AS was_cut
FROM texts
