-- uses: active_tenant_days
SELECT client_id, feed, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*)::int AS silent_days, last_date = DATE '2025-03-31' AS is_open
FROM (
    SELECT *, event_date - (row_number() OVER (PARTITION BY client_id, feed ORDER BY event_date))::int
                  AS stretch
    FROM (
        SELECT client_id, sale_date AS event_date, unnest(['alert', 'chargeback']) AS feed
        FROM active_tenant_days
        WHERE sale_date <= DATE '2025-03-31'
    )
    ANTI JOIN dispute_events USING (client_id, feed, event_date)
)
GROUP BY client_id, feed, stretch
HAVING count(*) >= 3
