-- uses: current_warehouse_rows
SELECT client_id, sale_date,
       count(*) AS row_count,
       count(*) FILTER (is_test_actual <> 'Yes') AS non_test_rows,
       count(DISTINCT order_id) FILTER (is_real) AS distinct_orders
FROM current_warehouse_rows
WHERE sale_date IS NOT NULL
GROUP BY ALL
