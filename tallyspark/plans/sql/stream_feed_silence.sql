-- uses: active_tenants
SELECT client_id, feed,
       max(event_date) FILTER (event_date <= DATE '2025-03-31') AS last_event_date,
       (DATE '2025-03-31' - last_event_date)::int AS silent_days,
       CASE WHEN silent_days <= 2 THEN 'fresh' WHEN silent_days <= 6 THEN 'quiet'
            WHEN silent_days >= 7 THEN 'silent' ELSE 'never' END AS freshness
FROM (SELECT client_id, unnest(['alert', 'chargeback']) AS feed FROM active_tenants)
LEFT JOIN dispute_events USING (client_id, feed)
GROUP BY client_id, feed
