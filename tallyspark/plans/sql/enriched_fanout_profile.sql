SELECT client_id, is_total, kind, row_kind, count(*) AS row_count,
       count(*) - count(order_id) AS rows_without_order,
       count(DISTINCT order_id) AS order_count,
       nullif(max(rows_of_order), 0) AS max_rows_per_order
FROM (
    SELECT *, count(order_id) OVER (PARTITION BY client_id, is_total, kind, row_kind, order_id)
                  AS rows_of_order
    FROM (
        SELECT client_id, false AS is_total, kind, row_kind, order_id FROM an_enriched
        UNION ALL SELECT client_id, true, NULL, NULL, order_id FROM an_enriched
    )
)
GROUP BY client_id, is_total, kind, row_kind
