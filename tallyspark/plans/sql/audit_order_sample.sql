-- uses: current_warehouse_rows
SELECT *,
       (row_number() OVER (PARTITION BY client_id, week_start
                           ORDER BY sha256(client_id || ':' || order_id)))::int AS draw_no,
       count(*) OVER (PARTITION BY client_id, week_start) AS stratum_orders,
       stratum_orders / least(stratum_orders, 5) AS weight
FROM (
    SELECT DISTINCT client_id, date_trunc('week', sale_date)::date AS week_start, order_id
    FROM current_warehouse_rows
    WHERE is_real AND order_id IS NOT NULL AND sale_date IS NOT NULL
)
QUALIFY draw_no <= 5
