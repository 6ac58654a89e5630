-- uses: drop_order_dedup, current_warehouse_rows
SELECT client_id, drop_test, flag_test, actual_test, count(*) AS order_count,
       drop_test = flag_test AND flag_test = actual_test AS agree
FROM (
    SELECT client_id, bool_or(d.is_test) AS drop_test, bool_or(w.is_test IS TRUE) AS flag_test,
           bool_or(is_test_actual IS NOT DISTINCT FROM 'Yes') AS actual_test
    FROM drop_order_dedup AS d
    JOIN current_warehouse_rows AS w USING (client_id, order_id)
    GROUP BY client_id, order_id
)
GROUP BY client_id, drop_test, flag_test, actual_test
