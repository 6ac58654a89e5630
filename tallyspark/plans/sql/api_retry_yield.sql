-- uses: api_retry_collapse
SELECT crm_name, answered_by_attempt, count(*) AS tenant_days, max(share) AS cumulative_share
FROM (
    SELECT crm_name, CASE WHEN api_count IS NOT NULL THEN attempt END AS answered_by_attempt,
           cume_dist() OVER (PARTITION BY crm_name ORDER BY answered_by_attempt NULLS LAST) AS share
    FROM api_retry_collapse
)
GROUP BY ALL
