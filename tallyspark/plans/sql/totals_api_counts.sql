-- uses: page_walks
WITH declared AS (
    SELECT client_id, sale_date, attempt, request,
           CASE WHEN page_no <> 1 THEN NULL
                WHEN regexp_full_match(stated, '[0-9]+')
                     OR json_type(doc, '$.message.totalResults') = 'BIGINT' THEN stated::bigint
                WHEN refused OR (doc ->> '$.message') = 'EMPTY' THEN 0 END AS n
    FROM page_walks
    WHERE crm_name = 'totals'
)
SELECT client_id, sale_date, attempt,
       max(n) FILTER (request = 'SALE') AS sale_count,
       max(n) FILTER (request = 'AUTHORIZE') AS authorize_count,
       sale_count + authorize_count AS api_count
FROM declared
GROUP BY client_id, sale_date, attempt
