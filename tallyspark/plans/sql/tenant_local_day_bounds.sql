-- uses: active_tenant_days
SELECT client_id, sale_date, zone_name,
       sale_date::timestamp AT TIME ZONE zone_name AT TIME ZONE 'America/New_York' AS start_at,
       (sale_date + TIME '23:59:59') AT TIME ZONE zone_name AT TIME ZONE 'America/New_York' AS end_at
FROM (
    SELECT client_id, sale_date,
           CASE WHEN timezone = 'ICT' THEN 'Asia/Bangkok'
                WHEN timezone = 'EST' THEN 'America/New_York'
                WHEN timezone = 'PST' THEN 'America/Los_Angeles'
                WHEN timezone = 'CST' THEN 'America/Chicago'
                WHEN timezone = 'MST' THEN 'America/Denver'
                WHEN timezone = 'GMT' THEN 'Europe/London'
                WHEN timezone LIKE '%/%' AND timezone NOT LIKE 'SystemV/%'
                     AND timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone
                ELSE 'UTC' END AS zone_name
    FROM active_tenant_days
    LEFT JOIN tenant_status USING (client_id)
)
