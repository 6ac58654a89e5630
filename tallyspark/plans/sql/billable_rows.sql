SELECT client_id, report_date, order_total
FROM an_enriched
WHERE kind = 'sale' AND is_approved AND row_kind IN ('order', 'alert_orphan', 'alert_event')
