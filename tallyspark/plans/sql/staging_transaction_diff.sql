-- uses: totals_api_transactions
SELECT client_id, transaction_id,
       CASE WHEN n IS NULL THEN 'not_staged' WHEN fetch_id IS NULL THEN 'not_in_api'
            WHEN n > 1 THEN 'repeated' WHEN amount <> staged_amount THEN 'amount' END AS problem,
       amount AS api_amount, staged_amount, coalesce(n, 0) AS staged_rows
FROM (
    SELECT * FROM totals_api_transactions
    QUALIFY row_number() OVER (
        PARTITION BY client_id, transaction_id ORDER BY fetch_id DESC, entry_no DESC
    ) = 1
)
FULL JOIN (
    SELECT client_id, transaction_id, count(*) AS n, max(amount) AS staged_amount
    FROM wh_transactions
    WHERE end_date = DATE '9999-12-31' AND crm_name = 'totals' AND txn_type IN ('SALE', 'AUTHORIZE')
    GROUP BY ALL
) USING (client_id, transaction_id)
WHERE transaction_id IS NOT NULL AND problem IS NOT NULL
