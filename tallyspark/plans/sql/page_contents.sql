-- Every page's last fetch. `doc` is its body if the page is good, else null.
SELECT *, CASE WHEN outcome = 'good' THEN body END::json AS doc
FROM (
    SELECT *, count(*) OVER page AS fetches,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN json_type(try_cast(body AS json)) = 'OBJECT' THEN 'good'
                ELSE 'bad_body' END AS outcome
    FROM api_pages
    WINDOW page AS (PARTITION BY client_id, crm_name, sale_date, attempt, request, page_no)
    QUALIFY fetch_id = max(fetch_id) OVER page
)
