-- uses: page_contents, current_warehouse_rows, current_analytics_rows, enriched_sale_lines
WITH reported AS (
    SELECT client_id AS tenant, id, min(sale_date) AS first_day
    FROM (
        SELECT client_id, sale_date, unnest(json_extract_string(doc, '$.order_id[*]')) AS id
        FROM page_contents
        WHERE crm_name = 'idlist'
    )
    WHERE id IS NOT NULL
    GROUP BY ALL
), traced AS (
    SELECT *,
           EXISTS (FROM order_drops WHERE client_id = tenant AND order_id = id) AS in_drops,
           EXISTS (FROM current_warehouse_rows WHERE client_id = tenant AND order_id = id)
               AS in_warehouse,
           EXISTS (FROM current_analytics_rows WHERE client_id = tenant AND order_id = id)
               AS in_analytics,
           EXISTS (FROM enriched_sale_lines WHERE client_id = tenant AND order_id = id) AS in_enriched,
           EXISTS (FROM current_warehouse_rows WHERE client_id = tenant AND order_id = id AND NOT is_real)
               AS test_or_excluded
    FROM reported
)
SELECT tenant AS client_id, id AS order_id, first_day AS sale_date,
       in_drops, in_warehouse, in_analytics, in_enriched,
       CASE WHEN NOT in_drops THEN 'drops' WHEN NOT in_warehouse THEN 'warehouse'
            WHEN NOT in_analytics THEN 'analytics' WHEN NOT in_enriched THEN 'enriched'
       END AS first_missing,
       test_or_excluded
FROM traced
