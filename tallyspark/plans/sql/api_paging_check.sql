-- uses: page_walks
SELECT client_id, crm_name, sale_date, attempt, request,
       bool_or(walked AND is_last) AS is_complete,
       count(*) FILTER (walked) AS pages_walked,
       count(*) FILTER (NOT walked) AS other_pages,
       coalesce(sum(len(items)) FILTER (walked), 0)::bigint AS entries
FROM page_walks
GROUP BY ALL
