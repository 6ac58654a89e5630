-- uses: trailing_verdicts
WITH judged AS (FROM trailing_verdicts WHERE status <> 'ERROR'),
steps (client_id, crm_name, sale_date, step_no, stage, rule, sent, arrived) AS (
    SELECT client_id, crm_name, sale_date, 1, 'drops', 'shortfall', api_count, drop_total
    FROM judged WHERE crm_name = 'idlist'
    UNION ALL
    SELECT client_id, crm_name, sale_date, 2, 'staging', 'ratio', api_total, staged_count
    FROM judged WHERE crm_name = 'flagged'
    UNION ALL
    SELECT client_id, crm_name, sale_date, 3, 'warehouse',
           if(crm_name = 'flagged', 'ratio', 'two_sided'),
           if(crm_name = 'idlist', drop_non_test, api_count), db_count
    FROM judged WHERE db_count IS NOT NULL
    UNION ALL
    SELECT client_id, crm_name, sale_date, 4, 'analytics', 'two_sided', wh_count, an_count
    FROM judged
    UNION ALL
    SELECT client_id, crm_name, sale_date, 5, 'enriched', 'two_sided', an_count, enriched_count
    FROM judged
)
SELECT * EXCLUDE (r),
       if(rule = 'two_sided', abs(sent - arrived), greatest(sent - arrived, 0)) AS difference,
       CASE WHEN rule = 'ratio' THEN r / 10
            WHEN r IS NOT NULL THEN greatest(5, 0.01 * r + 1.65 * sqrt(0.01 * r)) END AS allowed,
       CASE WHEN rule = 'ratio' THEN 10 WHEN r = 0 THEN 100 ELSE 100 * allowed / r END
           AS allowed_pct,
       CASE WHEN rule <> 'ratio' THEN (difference <= allowed) IS TRUE
            WHEN sent = 0 THEN arrived = 0
            ELSE 10 * arrived >= 9 * sent END AS passed
FROM (
    SELECT *,
           CASE WHEN rule <> 'two_sided' THEN sent
                WHEN sent + arrived IS NOT NULL THEN greatest(sent, arrived) END::double AS r
    FROM steps
)
