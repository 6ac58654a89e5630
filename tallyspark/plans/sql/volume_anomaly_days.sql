-- uses: active_tenant_days, warehouse_daily_counts
SELECT *, if(row_count < baseline, 'low', 'high') AS direction
FROM (
    SELECT client_id, sale_date, volume AS row_count,
           median(volume::double) OVER fortnight AS baseline,
           mad(volume::double) OVER fortnight AS spread
    FROM (
        SELECT client_id, sale_date, coalesce(row_count, 0) AS volume
        FROM active_tenant_days
        LEFT JOIN warehouse_daily_counts USING (client_id, sale_date)
    )
    WINDOW fortnight AS (
        PARTITION BY client_id ORDER BY sale_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
WHERE sale_date >= DATE '2025-03-03' AND abs(row_count - baseline) > greatest(5, 5 * spread)
