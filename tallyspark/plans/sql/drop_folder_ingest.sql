-- uses: parsed_drops
SELECT client_id, feed, snapshot_date,
       count(DISTINCT file_name) AS files,
       count(DISTINCT place) AS row_count,
       count(*) - count(DISTINCT place) AS repeated_rows,
       count(DISTINCT place) FILTER (sale_date IS NULL) AS bad_date_rows,
       count(DISTINCT place) FILTER (sale_date IS NOT NULL AND NOT is_filed_right) AS misfiled_rows,
       count(DISTINCT place) FILTER (is_filed_right AND NOT has_usable_id) AS bad_id_rows,
       count(DISTINCT place) FILTER (is_filed_right AND has_usable_id) AS good_rows
FROM (SELECT *, row_no || ' ' || file_name AS place FROM parsed_drops)
GROUP BY client_id, feed, snapshot_date
