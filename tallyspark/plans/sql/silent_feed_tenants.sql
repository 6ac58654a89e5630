-- uses: recent_notices
SELECT feed, 3 AS window_days, client_id, client_name FROM recent_notices WHERE seen_3d IS NULL
UNION ALL
SELECT feed, 7, client_id, client_name FROM recent_notices WHERE seen_7d IS NULL
