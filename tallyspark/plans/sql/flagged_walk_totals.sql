-- uses: page_walks, flagged_api_transactions
SELECT client_id, sale_date, attempt,
       bool_or(request = 'ALL' AND page_no = 1 AND succeeded AND NOT (is_last AND len(items) = 0))
           AS opened,
       bool_or(request = 'ALL' AND walked AND is_last) AS complete,
       coalesce(sum(transactions) FILTER (request = 'ALL' AND walked), 0)::bigint AS transactions,
       coalesce(sum(real_orders) FILTER (request = 'ALL' AND walked), 0)::bigint AS real_orders
FROM page_walks
LEFT JOIN (
    SELECT fetch_id, count(*) AS transactions, count(*) FILTER (txn_class = 'order') AS real_orders
    FROM flagged_api_transactions
    GROUP BY fetch_id
) USING (fetch_id)
WHERE crm_name = 'flagged'
GROUP BY client_id, sale_date, attempt
