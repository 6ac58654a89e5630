-- uses: page_walks, nested_api_line_items
SELECT client_id, sale_date, attempt,
       bool_or(request = '1' AND page_no = 1 AND walked AND NOT refused) AS opened,
       count(*) FILTER (request IN ('1', '6', '7', '8') AND walked AND is_last) = 4 AS complete,
       coalesce(sum(lines) FILTER (walked AND NOT refused), 0)::bigint AS lines,
       coalesce(sum(real_lines) FILTER (walked AND NOT refused), 0)::bigint AS real_lines
FROM page_walks
LEFT JOIN (
    SELECT fetch_id, count(*) AS lines, count(*) FILTER (NOT is_test) AS real_lines
    FROM nested_api_line_items
    GROUP BY fetch_id
) USING (fetch_id)
WHERE crm_name = 'nested'
GROUP BY client_id, sale_date, attempt
