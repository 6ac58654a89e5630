-- uses: current_warehouse_rows, current_analytics_rows
SELECT client_id, sale_date, count(in_wh) AS wh_count, count(in_an) AS an_count,
       count(*) FILTER (in_an IS NULL) AS only_wh, count(*) FILTER (in_wh IS NULL) AS only_an,
       0.01e0 * greatest(wh_count, an_count) AS expected,
       abs(wh_count - an_count) <= greatest(5, expected + 1.65 * sqrt(expected)) AS sync_pass
FROM (SELECT DISTINCT client_id, sale_date, order_id, 1 AS in_wh FROM current_warehouse_rows WHERE is_real)
FULL JOIN (
    SELECT DISTINCT client_id, sale_date, order_id, 1 AS in_an FROM current_analytics_rows WHERE is_real
) USING (client_id, sale_date, order_id)
WHERE sale_date IS NOT NULL AND order_id IS NOT NULL
GROUP BY client_id, sale_date
