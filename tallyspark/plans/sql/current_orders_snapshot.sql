-- uses: current_warehouse_rows
SELECT client_id, order_id, line_no, date_of_sale, order_total, loaded_at,
       count(*) OVER (PARTITION BY client_id, order_id, line_no) AS current_rows
FROM current_warehouse_rows
WHERE order_id IS NOT NULL AND line_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id, order_id, line_no
    ORDER BY loaded_at DESC NULLS LAST, date_of_sale DESC NULLS LAST, order_total DESC NULLS LAST
) = 1
