-- uses: drop_winners_by_cutoff
SELECT client_id, sale_date, order_id, feed, snapshot_date, file_name, row_no, transaction_id
FROM drop_winners_by_cutoff
WHERE cutoff = DATE '9999-12-31'
