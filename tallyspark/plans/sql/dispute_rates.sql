-- uses: active_tenants, current_warehouse_rows
SELECT client_id, week_start, coalesce(sold, 0) AS approved_orders,
       coalesce(alerted, 0) AS alerts, coalesce(charged, 0) AS chargebacks,
       alerts / sold AS alert_rate, chargebacks / sold AS chargeback_rate
FROM (
    SELECT client_id, date_trunc('week', sale_date)::date AS week_start,
           count(DISTINCT order_id) AS sold
    FROM current_warehouse_rows
    WHERE is_real AND is_approved AND order_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (
    SELECT client_id, date_trunc('week', event_date)::date AS week_start,
           count(*) FILTER (feed = 'alert') AS alerted, count(*) FILTER (feed = 'chargeback') AS charged
    FROM dispute_events
    WHERE feed IN ('alert', 'chargeback') AND event_date IS NOT NULL
    GROUP BY ALL
) USING (client_id, week_start)
WHERE client_id IN (SELECT client_id FROM active_tenants)
