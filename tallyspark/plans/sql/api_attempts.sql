-- uses: idlist_api_counts, nested_api_counts, totals_api_counts, flagged_api_counts
SELECT client_id, 'flagged' AS crm_name, sale_date, attempt, api_count, api_total
FROM flagged_api_counts
UNION ALL SELECT client_id, 'idlist', sale_date, attempt, api_count, NULL FROM idlist_api_counts
UNION ALL SELECT client_id, 'nested', sale_date, attempt, api_count, NULL FROM nested_api_counts
UNION ALL SELECT client_id, 'totals', sale_date, attempt, api_count, NULL FROM totals_api_counts
