-- uses: parsed_drops
SELECT client_id, lag_days, count(*) AS order_count, max(settled) AS settled_share
FROM (
    SELECT client_id, lag_days, cume_dist() OVER (PARTITION BY client_id ORDER BY lag_days) AS settled
    FROM (
        SELECT client_id, (max(snapshot_date) - sale_date)::int AS lag_days
        FROM parsed_drops
        WHERE order_id IS NOT NULL AND sale_date <= snapshot_date
        GROUP BY client_id, sale_date, order_id
    )
)
GROUP BY ALL
