WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS json)) = 'OBJECT' THEN body END::json AS doc
    FROM billing_objects
)
SELECT s.object_id AS subscription_id, s.client_id,
       s.doc ->> '$.status' AS status,
       s.doc ->> '$.items.data[0].id' AS item_id,
       s.doc ->> '$.items.data[0].price.id' AS price_id,
       (coalesce(s.doc ->> '$.items.data[0].price.unit_amount',
                 s.doc ->> '$.items.data[0].plan.amount')::bigint * 0.01)::decimal(18, 2)
           AS current_price,
       make_timestamp(1000000 * nullif((s.doc ->> '$.items.data[0].current_period_end')::bigint, 0))::date
           AS next_payment_date,
       make_timestamp(1000000 * nullif((i.doc ->> '$.status_transitions.paid_at')::bigint, 0))::date
           AS last_payment_date
FROM objects AS s
LEFT JOIN objects AS i ON i.object_type = 'invoice' AND i.object_id = (s.doc ->> '$.latest_invoice')
WHERE s.object_type = 'subscription'
