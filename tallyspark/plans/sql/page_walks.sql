-- uses: page_contents
WITH paged AS (
    SELECT *,
           coalesce(CASE crm_name WHEN 'totals' THEN json_extract(doc, '$.message.data[*]')
                                  ELSE json_extract(doc, '$.transactions[*]') END, []) AS items,
           CASE crm_name WHEN 'totals' THEN doc ->> '$.message.totalResults'
                         ELSE doc ->> '$.total' END AS stated,
           (doc ->> '$.result') IS NOT DISTINCT FROM 'ERROR' AS refused,
           (doc -> '$.success')::text IS NOT DISTINCT FROM 'true' AS succeeded,
           CASE WHEN crm_name = 'flagged'
                THEN NOT succeeded OR (doc -> '$.moreResults')::text IS DISTINCT FROM 'true'
                ELSE refused OR 200 * page_no::bigint >=
                     CASE WHEN regexp_full_match(stated, '[0-9]+') THEN stated::bigint ELSE 0 END
           END AS is_last
    FROM page_contents
    WHERE crm_name IN ('totals', 'nested', 'flagged')
)
SELECT *,
       outcome = 'good' AND page_no - 1 = (
           SELECT count(*) FROM paged AS earlier
           WHERE (earlier.client_id, earlier.crm_name, earlier.sale_date, earlier.attempt,
                  earlier.request) = (p.client_id, p.crm_name, p.sale_date, p.attempt, p.request)
             AND earlier.page_no BETWEEN 1 AND p.page_no - 1
             AND earlier.outcome = 'good' AND NOT earlier.is_last
       ) AS walked
FROM paged AS p
