-- uses: store_counts
SELECT client_id, sale_date, wh_count, an_count, difference,
       CASE WHEN r IS NOT NULL THEN greatest(5, 0.01 * r + 1.65 * sqrt(0.01 * r)) END AS allowed,
       CASE WHEN r = 0 THEN 100 ELSE 100 * (r - difference) / r END AS match_pct,
       (difference <= allowed) IS TRUE AS sync_pass
FROM (
    SELECT *, abs(wh_count - an_count) AS difference, (wh_count + an_count + difference) / 2 AS r
    FROM store_counts
)
