-- uses: active_tenants
-- Per active tenant and feed, the notices of the week to 2025-03-31.
SELECT t.client_id, client_name, t.feed,
       nullif(count(*) FILTER (event_date = '2025-03-25'), 0) AS day_1,
       nullif(count(*) FILTER (event_date = '2025-03-26'), 0) AS day_2,
       nullif(count(*) FILTER (event_date = '2025-03-27'), 0) AS day_3,
       nullif(count(*) FILTER (event_date = '2025-03-28'), 0) AS day_4,
       nullif(count(*) FILTER (event_date = '2025-03-29'), 0) AS day_5,
       nullif(count(*) FILTER (event_date = '2025-03-30'), 0) AS day_6,
       nullif(count(*) FILTER (event_date = '2025-03-31'), 0) AS day_7,
       list(source) FILTER (event_date BETWEEN '2025-03-29' AND '2025-03-31') AS seen_3d,
       list(source) FILTER (event_date BETWEEN '2025-03-25' AND '2025-03-31') AS seen_7d
FROM (SELECT *, unnest(['alert', 'chargeback']) AS feed FROM active_tenants) AS t
LEFT JOIN dispute_events AS e ON e.client_id = t.client_id AND e.feed = t.feed
GROUP BY t.client_id, client_name, t.feed
