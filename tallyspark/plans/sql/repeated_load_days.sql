-- uses: current_warehouse_rows
SELECT client_id, sale_date, count(DISTINCT (order_id, line_no)) AS lines,
       count(DISTINCT (order_id, line_no)) FILTER (copies > 1) AS repeated_lines,
       count(*) - lines AS surplus_rows,
       repeated_lines > 5 AND 2 * repeated_lines > lines AS loaded_twice
FROM (
    SELECT *, count(*) OVER (PARTITION BY client_id, sale_date, order_id, line_no) AS copies
    FROM current_warehouse_rows
    WHERE sale_date IS NOT NULL AND order_id IS NOT NULL AND line_no IS NOT NULL
)
GROUP BY client_id, sale_date
HAVING repeated_lines > 0
