-- uses: recent_notices
WITH windows (feed, window_days, start_date) AS (
    VALUES ('alert', 3, DATE '2025-03-29'), ('alert', 7, DATE '2025-03-25'),
           ('chargeback', 3, DATE '2025-03-29'), ('chargeback', 7, DATE '2025-03-25')
)
SELECT feed, window_days, start_date,
       count(client_id) AS active_tenants,
       count(client_id) FILTER (NOT is_missing) AS with_data,
       count(client_id) FILTER (is_missing) AS missing,
       (SELECT count(*) FROM dispute_events AS e
        WHERE e.feed = w.feed AND event_date BETWEEN start_date AND '2025-03-31') AS event_count,
       coalesce(string_agg(client_id || ': ' || coalesce(client_name, 'None'), E'\n' ORDER BY client_id)
                    FILTER (is_missing), '') AS missing_list,
       (count(client_id) FILTER (seen_3d IS NULL) > 0)::int AS exit_code
FROM (
    SELECT *, if(window_days = 3, seen_3d, seen_7d) IS NULL AS is_missing
    FROM windows LEFT JOIN recent_notices USING (feed)
) AS w
GROUP BY feed, window_days, start_date
