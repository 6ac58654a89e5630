-- uses: reviewed_accounts
SELECT subscription_id, client_id, status, next_payment_date, outcome
FROM reviewed_accounts
WHERE client_name <> ''
