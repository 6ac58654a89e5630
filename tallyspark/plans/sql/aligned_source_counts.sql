-- uses: counts_by_retries
SELECT client_id, crm_name, sale_date, api_count,
       CASE WHEN crm_name = 'idlist' THEN drop_total END AS drop_total,
       staged_rows, wh_rows, wh_count, an_count, enriched_count
FROM counts_by_retries
WHERE retries = 2
