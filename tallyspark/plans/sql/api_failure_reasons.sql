-- uses: api_retry_collapse, page_walks
WITH asked AS (
    SELECT client_id, crm_name, sale_date, attempt,
           unnest(requests) AS request, generate_subscripts(requests, 1) AS turn
    FROM (
        SELECT *, CASE crm_name WHEN 'idlist' THEN ['FULL', 'AM', 'PM']
                                WHEN 'nested' THEN ['1', '6', '7', '8']
                                WHEN 'totals' THEN ['SALE', 'AUTHORIZE']
                                ELSE ['ALL'] END AS requests
        FROM api_retry_collapse
        WHERE api_count IS NULL
    )
),
pages AS (
    SELECT *, CASE crm_name WHEN 'flagged' THEN NOT succeeded ELSE refused END AS says_no
    FROM (FROM page_walks UNION ALL BY NAME FROM page_contents WHERE crm_name = 'idlist')
),
judged AS (
    SELECT client_id, crm_name, sale_date, attempt, request, turn,
           turn > 1 OR count(*) FILTER (walked AND page_no = 1 AND NOT says_no
               AND (crm_name = 'nested' OR NOT is_last OR len(items) > 0)) > 0 AS opened,
           CASE crm_name
               WHEN 'idlist' THEN bool_and(outcome = 'good')
               WHEN 'totals' THEN bool_or(page_no = 1 AND (
                   regexp_full_match(stated, '[0-9]+') OR refused OR (doc ->> '$.message') = 'EMPTY'
                   OR json_type(doc, '$.message.totalResults') = 'BIGINT'))
               ELSE opened AND bool_or(walked AND is_last) END AS is_sound,
           CASE WHEN crm_name = 'idlist' THEN min(page_no) FILTER (outcome <> 'good')
                WHEN crm_name = 'totals' OR NOT opened THEN 1
                ELSE count(*) FILTER (walked) + 1 END::int AS broken_at
    FROM asked LEFT JOIN pages USING (client_id, crm_name, sale_date, attempt, request)
    GROUP BY client_id, crm_name, sale_date, attempt, request, turn
),
breaks AS (
    SELECT client_id, crm_name, sale_date, attempt,
           first(request ORDER BY turn) FILTER (is_sound IS NOT TRUE) AS request,
           first(broken_at ORDER BY turn) FILTER (is_sound IS NOT TRUE) AS page_no
    FROM judged
    GROUP BY ALL
)
SELECT client_id, crm_name, sale_date, attempt,
       CASE WHEN outcome <> 'good' THEN outcome
            WHEN outcome IS NULL AND request IS NOT NULL THEN 'missing_page'
            WHEN says_no THEN 'refused'
            ELSE 'unusable_answer' END AS reason,
       request, page_no, http_status
FROM breaks LEFT JOIN pages USING (client_id, crm_name, sale_date, attempt, request, page_no)
