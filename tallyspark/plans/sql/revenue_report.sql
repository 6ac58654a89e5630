-- uses: reviewed_accounts
SELECT subscription_id, client_id, client_name,
       'https://billing.example/subscriptions/' || subscription_id AS subscription_url,
       coalesce(last_payment_date::text, 'N/A') AS last_payment_date,
       coalesce(next_payment_date::text, 'N/A') AS next_payment_date,
       revenue, revenue_available
FROM reviewed_accounts
WHERE client_name <> ''
