-- uses: flagged_walk_totals
SELECT client_id, sale_date, attempt,
       CASE WHEN opened AND complete THEN transactions END AS api_total,
       CASE WHEN opened AND complete THEN transactions - real_orders END AS excluded_count,
       CASE WHEN opened AND complete THEN real_orders END AS api_count
FROM flagged_walk_totals
