-- uses: nested_walk_totals
SELECT client_id, sale_date, attempt,
       CASE WHEN opened AND complete THEN lines END AS api_total,
       CASE WHEN opened AND complete THEN real_lines END AS api_count
FROM nested_walk_totals
