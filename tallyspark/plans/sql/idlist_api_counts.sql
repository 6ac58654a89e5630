-- uses: page_contents
WITH lists AS (
    SELECT client_id, sale_date, attempt, request,
           CASE WHEN bool_and(outcome = 'good')
                THEN flatten(list(coalesce(json_extract_string(doc, '$.order_id[*]'), []))) END AS ids
    FROM page_contents
    WHERE crm_name = 'idlist'
    GROUP BY client_id, sale_date, attempt, request
), days AS (
    SELECT client_id, sale_date, attempt,
           any_value(ids) FILTER (request = 'FULL') AS whole,
           any_value(ids) FILTER (request = 'AM') AS am,
           any_value(ids) FILTER (request = 'PM') AS pm
    FROM lists
    GROUP BY ALL
)
SELECT client_id, sale_date, attempt,
       len(whole) AS full_length,
       (len(whole) >= 50000) IS TRUE AS was_split,
       was_split AND am IS NOT NULL AND pm IS NOT NULL
           AND (len(am) >= 50000 OR len(pm) >= 50000) AS half_capped,
       CASE WHEN NOT was_split THEN len(whole)
            WHEN am IS NOT NULL AND pm IS NOT NULL THEN len(list_distinct(am || pm)) END AS api_count
FROM days
