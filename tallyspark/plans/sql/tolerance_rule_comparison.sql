-- uses: analytics_sync_check
SELECT CASE WHEN r = 0 THEN 0 ELSE rpad('1', length(r::text)::int, '0')::bigint END AS volume_floor,
       count(*) AS tenant_days,
       count(*) FILTER (NOT sync_pass) AS adaptive_fails,
       count(*) FILTER (100 * least(wh_count, an_count) < 99 * r) AS flat_fails,
       count(*) FILTER (10 * an_count < 9 * wh_count OR wh_count = 0 AND an_count > 0) AS ratio_fails
FROM (SELECT *, greatest(wh_count, an_count) AS r FROM analytics_sync_check)
WHERE difference IS NOT NULL
GROUP BY ALL
