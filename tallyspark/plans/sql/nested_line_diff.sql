-- uses: nested_api_line_items, current_warehouse_rows
SELECT client_id, order_id, line_no, sale_date,
       CASE WHEN n IS NULL THEN 'not_stored' WHEN n > 1 THEN 'repeated'
            WHEN is_test <> (coalesce(mark, 'Yes') = 'Yes') THEN 'test_mark'
            WHEN price <> stored_amount THEN 'amount' END AS problem,
       is_test, price, stored_amount, coalesce(n, 0) AS stored_rows
FROM (
    SELECT * FROM nested_api_line_items
    QUALIFY row_number() OVER (
        PARTITION BY client_id, order_id, line_no ORDER BY fetch_id DESC, entry_no DESC
    ) = 1
)
LEFT JOIN (
    SELECT client_id, order_id, line_no, count(*) AS n, max(order_total) AS stored_amount,
           max(is_test_actual) AS mark
    FROM current_warehouse_rows
    GROUP BY ALL
) USING (client_id, order_id, line_no)
WHERE order_id IS NOT NULL AND problem IS NOT NULL
