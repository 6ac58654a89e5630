SELECT feed, client_id, event_date, count(*) AS event_count,
       string_agg(DISTINCT source, ', ' ORDER BY source) AS sources
FROM dispute_events
WHERE client_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
