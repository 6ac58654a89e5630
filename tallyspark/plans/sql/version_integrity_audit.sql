WITH periods AS (
    SELECT DISTINCT client_id, order_id, line_no, start_date, end_date FROM wh_orders
), placed AS (
    SELECT *,
           (SELECT max(o.end_date) FROM periods AS o
            WHERE o.client_id = p.client_id AND o.order_id = p.order_id AND o.line_no = p.line_no
              AND o.end_date > o.start_date AND p.end_date > p.start_date
              AND (o.start_date, o.end_date) < (p.start_date, p.end_date)) AS reach
    FROM periods AS p
)
SELECT *
FROM (
    SELECT client_id, order_id, line_no,
           count(*) FILTER (end_date = DATE '9999-12-31') AS current_rows,
           count(*) FILTER (start_date IS NULL OR end_date IS NULL) AS undated_rows
    FROM wh_orders
    GROUP BY ALL
)
JOIN (
    SELECT client_id, order_id, line_no,
           count(*) FILTER (end_date <= start_date) AS empty_periods,
           count(*) FILTER (start_date < reach) AS overlap_count,
           count(*) FILTER (start_date > reach) AS gap_count
    FROM placed
    GROUP BY ALL
) USING (client_id, order_id, line_no)
WHERE current_rows <> 1 OR undated_rows + empty_periods + overlap_count + gap_count > 0
