-- uses: drop_winners_by_cutoff
SELECT client_id, sale_date, order_id, feed, snapshot_date, transaction_id, bill_email,
       marked_test AS is_test
FROM drop_winners_by_cutoff
WHERE cutoff = DATE '2025-04-01'
