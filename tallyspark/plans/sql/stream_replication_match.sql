SELECT w.client_id, w.order_id, w.line_no, w.start_date, loaded_at,
       min(a.synced_at) AS synced_at, count(a.synced_at) > 0 AS copied_in_time
FROM wh_orders AS w
LEFT JOIN an_orders AS a
    ON a.client_id = w.client_id AND a.order_id = w.order_id AND a.line_no = w.line_no
   AND a.start_date = w.start_date AND a.synced_at BETWEEN loaded_at AND loaded_at + INTERVAL 24 HOUR
WHERE w.order_id IS NOT NULL AND w.line_no IS NOT NULL AND w.start_date IS NOT NULL
  AND loaded_at IS NOT NULL
GROUP BY w.client_id, w.order_id, w.line_no, w.start_date, loaded_at
