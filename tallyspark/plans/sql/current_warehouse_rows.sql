SELECT *, date_of_sale AS sale_date, is_test IS NOT TRUE AND is_exclude IS NOT TRUE AS is_real
FROM wh_orders
WHERE end_date = DATE '9999-12-31'
