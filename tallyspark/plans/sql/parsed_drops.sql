SELECT *,
       CASE WHEN strftime(try_cast(date_of_sale AS date), '%Y-%m-%d') = date_of_sale
                 AND length(date_of_sale) = 10 AND date_of_sale >= '0001'
            THEN try_cast(date_of_sale AS date) END AS sale_date,
       (feed = 'initial' AND snapshot_date = sale_date
        OR feed = 'updated' AND snapshot_date >= sale_date) IS TRUE AS is_filed_right,
       (lower(regexp_replace(transaction_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            NOT IN ('', '0', 'nan', 'none')) IS TRUE AS has_transaction,
       (regexp_replace(order_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            NOT IN ('', 'nan', 'None')) IS TRUE AS has_usable_id,
       nullif(translate(regexp_replace(bill_email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email,
       (lower(is_test) = 'true' OR bill_email ILIKE '%test%') IS TRUE AS marked_test
FROM order_drops
