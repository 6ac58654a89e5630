SELECT c.dispute_id, c.client_id, c.order_id, c.event_date, a.dispute_id AS alert_id,
       a.source AS alert_source, (c.event_date - a.event_date)::int AS lead_days
FROM dispute_events AS c
LEFT JOIN dispute_events AS a
    ON a.feed = 'alert' AND a.client_id = c.client_id AND a.order_id = c.order_id
   AND a.event_date <= c.event_date
WHERE c.feed = 'chargeback'
QUALIFY row_number() OVER (PARTITION BY c.dispute_id ORDER BY a.event_date DESC, a.dispute_id DESC) = 1
