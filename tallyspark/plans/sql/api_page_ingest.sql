-- uses: page_contents
SELECT client_id, crm_name, sale_date, attempt, request, page_no, fetch_id, fetches, outcome
FROM page_contents
