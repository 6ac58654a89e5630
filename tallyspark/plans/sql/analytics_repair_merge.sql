-- uses: current_orders_snapshot, current_analytics_rows
SELECT client_id, order_id, line_no,
       CASE WHEN t.end_date IS NULL THEN 'insert'
            WHEN s.current_rows IS NULL THEN 'delete'
            WHEN s.date_of_sale IS DISTINCT FROM t.date_of_sale
                 OR s.order_total IS DISTINCT FROM t.order_total THEN 'update'
            ELSE 'keep' END AS action,
       s.date_of_sale, s.order_total
FROM current_orders_snapshot AS s
FULL JOIN (
    SELECT * FROM current_analytics_rows
    WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, order_id, line_no
        ORDER BY synced_at DESC NULLS LAST, date_of_sale DESC NULLS LAST, order_total DESC NULLS LAST
    ) = 1
) AS t USING (client_id, order_id, line_no)
