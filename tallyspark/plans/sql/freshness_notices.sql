-- uses: freshness_digest
SELECT feed, NULL::bigint AS client_id,
       concat('<b>', title, E' Data Check</b>\n\n',
              E'<b>Last 3 Days (03/29 - 03/31)</b>\nClients with Data: ', s.with_data, '/',
              s.active_tenants, E'\nMissing: ', s.missing, ' | ', title, 's: ', s.event_count,
              E'\n\n<b>Last 7 Days (03/25 - 03/31)</b>\nClients with Data: ', l.with_data, '/',
              l.active_tenants, E'\nMissing: ', l.missing, ' | ', title, 's: ', l.event_count,
              CASE WHEN l.missing > 0 THEN E'\n\n<b>Missing (all 7 days):</b>' END) AS text
FROM (VALUES ('alert', 'Alert'), ('chargeback', 'Chargeback')) AS feeds (feed, title)
JOIN (FROM freshness_digest WHERE window_days = 3) AS s USING (feed)
JOIN (FROM freshness_digest WHERE window_days = 7) AS l USING (feed)
UNION ALL
SELECT feed, client_id, concat('  - ', client_id, ': ', coalesce(client_name, 'None'))
FROM recent_notices
WHERE seen_7d IS NULL
