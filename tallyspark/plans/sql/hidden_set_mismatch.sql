-- uses: compared_order_sets
SELECT client_id, sale_date, wh_count, an_count, only_wh, only_an
FROM compared_order_sets
WHERE sync_pass AND only_wh + only_an > 0
