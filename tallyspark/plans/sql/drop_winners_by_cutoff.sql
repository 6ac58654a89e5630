-- uses: parsed_drops
SELECT *
FROM (
    SELECT *, unnest([DATE '2025-03-24', DATE '2025-04-01', DATE '9999-12-31']) AS cutoff
    FROM parsed_drops
)
WHERE is_filed_right AND snapshot_date <= cutoff
QUALIFY row_number() OVER (
    PARTITION BY cutoff, client_id, sale_date, order_id
    ORDER BY has_transaction DESC, feed = 'updated' DESC, snapshot_date DESC, file_name DESC,
             row_no DESC
) = 1
