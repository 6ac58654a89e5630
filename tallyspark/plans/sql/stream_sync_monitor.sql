-- uses: compared_order_sets
SELECT client_id, sale_date, wh_count, an_count, sync_pass
FROM compared_order_sets
