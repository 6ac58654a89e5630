-- uses: drop_order_dedup, current_warehouse_rows
SELECT client_id, shift_days, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS share
FROM (
    SELECT client_id, (max(w.sale_date) - min(d.sale_date))::int AS shift_days
    FROM drop_order_dedup AS d
    JOIN current_warehouse_rows AS w USING (client_id, order_id)
    GROUP BY client_id, order_id
)
WHERE shift_days IS NOT NULL
GROUP BY client_id, shift_days
