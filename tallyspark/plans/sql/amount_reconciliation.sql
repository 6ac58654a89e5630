-- uses: current_warehouse_rows, enriched_sale_lines
SELECT client_id, sale_date,
       coalesce(w.amount, 0)::decimal(28, 2) AS wh_amount,
       coalesce(e.amount, 0)::decimal(28, 2) AS enriched_amount,
       (enriched_amount - wh_amount)::decimal(28, 2) AS gap,
       (sum(gap) OVER (PARTITION BY client_id ORDER BY sale_date))::decimal(28, 2) AS running_gap
FROM (
    SELECT client_id, sale_date, sum(order_total) AS amount
    FROM current_warehouse_rows WHERE is_real AND is_approved GROUP BY ALL
) AS w
FULL JOIN (
    SELECT client_id, sale_date, sum(order_total) AS amount
    FROM enriched_sale_lines WHERE is_real AND is_approved GROUP BY ALL
) AS e USING (client_id, sale_date)
WHERE sale_date IS NOT NULL
