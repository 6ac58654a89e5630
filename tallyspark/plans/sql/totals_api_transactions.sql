-- uses: page_walks
SELECT fetch_id, entry_no, client_id, sale_date, attempt, request,
       item ->> 'transactionId' AS transaction_id,
       item ->> 'orderId' AS order_id,
       CASE WHEN strftime(created, '%Y-%m-%d %H:%M:%S') = (item ->> 'dateCreated') THEN created END
           AS created_at,
       try_cast(item ->> 'totalAmount' AS decimal(18, 2)) AS amount,
       (item ->> 'responseType') IS NOT DISTINCT FROM 'SUCCESS' AS is_approved
FROM (
    SELECT *, try_strptime(item ->> 'dateCreated', '%Y-%m-%d %H:%M:%S') AS created
    FROM (
        SELECT fetch_id, client_id, sale_date, attempt, request,
               unnest(items) AS item, unnest(range(len(items)))::int AS entry_no
        FROM page_walks
        WHERE crm_name = 'totals'
    )
)
