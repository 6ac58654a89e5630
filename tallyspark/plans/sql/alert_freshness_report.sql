-- uses: recent_notices
SELECT client_id, client_name, day_1, day_2, day_3, day_4, day_5, day_6, day_7,
       CASE WHEN seen_3d IS NULL THEN 'NO DATA' WHEN list_count(seen_3d) = 0 THEN 'None'
            ELSE array_to_string(list_sort(list_distinct(seen_3d)), ', ') END AS sources_3d,
       CASE WHEN seen_7d IS NULL THEN 'NO DATA' WHEN list_count(seen_7d) = 0 THEN 'None'
            ELSE array_to_string(list_sort(list_distinct(seen_7d)), ', ') END AS sources_7d
FROM recent_notices
WHERE feed = 'alert'
