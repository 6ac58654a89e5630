-- uses: drop_order_dedup
SELECT client_id, sale_date,
       count(*) AS drop_total,
       count(*) FILTER (is_test) AS drop_test,
       count(*) FILTER (NOT is_test) AS drop_non_test,
       count(*) FILTER (feed = 'updated') AS won_by_update
FROM drop_order_dedup
GROUP BY ALL
