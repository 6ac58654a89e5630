-- uses: analytics_sync_check
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY orders_off DESC, client_id))::int AS place,
       client_id, failed_days, orders_off
FROM (
    SELECT date_trunc('week', sale_date)::date AS week_start, client_id,
           count(*) AS failed_days, sum(difference)::bigint AS orders_off
    FROM analytics_sync_check
    WHERE NOT sync_pass AND difference IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
