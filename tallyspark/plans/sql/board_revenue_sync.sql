-- uses: reviewed_accounts
SELECT record_id, b.client_id,
       coalesce(t.revenue, b.revenue)::decimal(28, 2) AS revenue,
       coalesce(t.price_tier, b.price_tier) AS price_tier,
       coalesce(t.paid, b.last_payment_date) AS last_payment_date,
       t.client_id IS NOT NULL AS updated
FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY view_position DESC, record_id DESC)
                  AS from_bottom
    FROM board_records
) AS b
LEFT JOIN (
    SELECT client_id, revenue, price_tier, max(last_payment_date) AS paid
    FROM reviewed_accounts
    WHERE client_name <> '' AND client_id <> 0
    GROUP BY ALL
) AS t ON t.client_id = b.client_id AND from_bottom = 1
