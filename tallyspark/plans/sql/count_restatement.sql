SELECT client_id, date_of_sale AS sale_date, age_days,
       count(DISTINCT order_id)
           FILTER (start_date <= date_of_sale + age_days AND end_date > date_of_sale + age_days)
           AS orders_then,
       count(DISTINCT order_id) FILTER (end_date = DATE '9999-12-31') AS orders_now,
       orders_now - orders_then AS restated
FROM (SELECT *, unnest([1, 3, 7]) AS age_days FROM wh_orders)
WHERE order_id IS NOT NULL AND date_of_sale IS NOT NULL
GROUP BY client_id, date_of_sale, age_days
