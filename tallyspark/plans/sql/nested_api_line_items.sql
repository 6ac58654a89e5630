-- uses: page_walks
WITH transactions AS (
    SELECT fetch_id, client_id, sale_date, attempt,
           unnest(items) AS item, unnest(range(len(items)))::int AS entry_no
    FROM page_walks
    WHERE crm_name = 'nested' AND request IN ('1', '6', '7', '8')
), lines AS (
    SELECT *, unnest(generate_series(1, greatest(len(line_items), 1)))::int AS line_no
    FROM (SELECT *, json_extract(item, '$.line_items[*]') AS line_items FROM transactions)
)
SELECT fetch_id, entry_no, line_no, client_id, sale_date, attempt,
       item ->> 'order_id' AS order_id,
       item ->> '$.customer.email' AS email,
       try_cast(line_items[line_no] ->> 'price' AS decimal(18, 2)) AS price,
       (bool_or((line_items[line_no] -> 'is_test')::text
                    IN ('true', '1', '1.0', '"true"', '"True"', '"1"'))
            OVER (PARTITION BY fetch_id, entry_no)
        OR (item ->> '$.customer.email') ILIKE '%test%') IS TRUE AS is_test
FROM lines
