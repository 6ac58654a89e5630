-- uses: reviewed_accounts, board_revenue_sync
SELECT client_id, a.revenue, a.price_tier, max(a.last_payment_date) AS last_payment_date, record_id
FROM reviewed_accounts AS a
LEFT JOIN (FROM board_revenue_sync WHERE updated) USING (client_id)
WHERE client_name <> ''
GROUP BY client_id, a.revenue, a.price_tier, record_id
