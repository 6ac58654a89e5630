-- uses: current_warehouse_rows, current_analytics_rows
SELECT client_id, order_id, line_no,
       CASE WHEN a.n IS NULL THEN 'missing' WHEN w.n IS NULL THEN 'extra' ELSE 'changed' END
           AS difference,
       coalesce(w.n, 0) AS wh_rows, coalesce(a.n, 0) AS an_rows
FROM (
    SELECT client_id, order_id, line_no, count(*) AS n,
           list_sort(list(DISTINCT concat(sale_date, '|', order_total, '|', is_test IS TRUE,
                                          is_exclude IS TRUE))) AS held
    FROM current_warehouse_rows
    GROUP BY client_id, order_id, line_no
) AS w
FULL JOIN (
    SELECT client_id, order_id, line_no, count(*) AS n,
           list_sort(list(DISTINCT concat(sale_date, '|', order_total, '|', coalesce(is_test, 0) <> 0,
                                          coalesce(is_exclude, 0) <> 0))) AS held
    FROM current_analytics_rows
    GROUP BY client_id, order_id, line_no
) AS a USING (client_id, order_id, line_no)
WHERE order_id IS NOT NULL AND line_no IS NOT NULL AND w.held IS DISTINCT FROM a.held
