-- uses: flagged_api_transactions
SELECT client_id, transaction_id,
       CASE WHEN n IS NULL THEN 'not_staged' WHEN fetch_id IS NULL THEN 'not_in_api'
            WHEN n > 1 THEN 'repeated'
            WHEN (txn_class = 'order') <> coalesce(txn_type IN ('SALE', 'AUTHORIZE'), false)
            THEN 'type' END AS problem,
       txn_class, txn_type, coalesce(n, 0) AS staged_rows
FROM (
    SELECT * FROM flagged_api_transactions
    QUALIFY row_number() OVER (
        PARTITION BY client_id, transaction_id ORDER BY fetch_id DESC, entry_no DESC
    ) = 1
)
FULL JOIN (
    SELECT client_id, transaction_id, count(*) AS n, max(txn_type) AS txn_type
    FROM wh_transactions
    WHERE end_date = DATE '9999-12-31' AND crm_name = 'flagged'
    GROUP BY ALL
) USING (client_id, transaction_id)
WHERE transaction_id IS NOT NULL AND problem IS NOT NULL
