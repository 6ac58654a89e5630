-- uses: recent_notices
SELECT client_id, client_name, day_1, day_2, day_3, day_4, day_5, day_6, day_7,
       if(seen_3d IS NULL, 'NO DATA', 'OK') AS status_3d,
       if(seen_7d IS NULL, 'NO DATA', 'OK') AS status_7d
FROM recent_notices
WHERE feed = 'chargeback'
