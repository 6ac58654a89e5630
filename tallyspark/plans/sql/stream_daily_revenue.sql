-- uses: active_tenants, billable_rows
SELECT client_id, report_date, count(*) AS sale_rows,
       coalesce(sum(order_total), 0)::decimal(28, 2) AS revenue
FROM billable_rows
JOIN active_tenants USING (client_id)
WHERE report_date IS NOT NULL
GROUP BY client_id, report_date
