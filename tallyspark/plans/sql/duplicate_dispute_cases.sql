SELECT feed, client_id, order_id, event_date, source, amount, count(*) AS notices,
       min(dispute_id) AS first_dispute_id, max(dispute_id) AS last_dispute_id
FROM dispute_events
WHERE client_id IS NOT NULL AND order_id <> '' AND event_date IS NOT NULL
GROUP BY ALL
HAVING notices > 1
