SELECT client_id, crm_name, date_created::date AS sale_date,
       count(*) AS row_count,
       count(*) FILTER (txn_type IN ('SALE', 'AUTHORIZE')) AS order_rows,
       count(DISTINCT transaction_id) AS distinct_transactions
FROM wh_transactions
WHERE end_date = DATE '9999-12-31' AND date_created IS NOT NULL
GROUP BY ALL
