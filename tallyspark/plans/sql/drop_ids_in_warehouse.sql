-- uses: drop_winners_by_cutoff, current_warehouse_rows
SELECT d.client_id, d.sale_date,
       count(DISTINCT d.order_id) FILTER (has_usable_id AND NOT marked_test) AS usable_ids,
       count(DISTINCT w.order_id) AS matched_ids,
       count(w.order_id) AS db_count
FROM drop_winners_by_cutoff AS d
LEFT JOIN current_warehouse_rows AS w
    ON w.client_id = d.client_id
   AND w.order_id = CASE WHEN has_usable_id AND NOT marked_test THEN d.order_id END
WHERE cutoff = DATE '2025-04-01'
GROUP BY ALL
