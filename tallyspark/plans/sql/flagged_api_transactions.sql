-- uses: page_walks
SELECT fetch_id, entry_no, client_id, sale_date, attempt,
       item ->> 'transactionId' AS transaction_id,
       CASE WHEN (item -> 'originalTransactionId')::text NOT IN ('0', '0.0', '""')
            THEN item ->> 'originalTransactionId' END AS ancestor_id,
       CASE WHEN (item ->> 'alertSource') <> 'Unassigned' THEN 'alert'
            WHEN (item ->> 'application') = 'Visa Fraud (TC40)' THEN 'fraud_notice'
            WHEN ancestor_id IS NOT NULL
                 AND ((item ->> 'refundSource') <> 'Unassigned' OR (item -> 'refunded')::text = 'true')
                 THEN 'refund'
            WHEN (item -> 'chargedBack')::text = 'true'
                 AND (item -> 'success')::text IS DISTINCT FROM 'true' THEN 'chargeback'
            ELSE 'order' END AS txn_class
FROM (
    SELECT fetch_id, client_id, sale_date, attempt,
           unnest(items) AS item, unnest(range(len(items)))::int AS entry_no
    FROM page_walks
    WHERE crm_name = 'flagged' AND succeeded
)
