-- uses: drop_winners_by_cutoff
SELECT client_id, sale_date,
       count(*) FILTER (cutoff = '2025-03-24') AS total_before,
       count(*) FILTER (cutoff = '2025-03-24' AND NOT marked_test) AS non_test_before,
       count(*) FILTER (cutoff = '2025-04-01') AS drop_total,
       count(*) FILTER (cutoff = '2025-04-01' AND NOT marked_test) AS drop_non_test,
       total_before <> drop_total OR non_test_before <> drop_non_test AS needs_recheck
FROM drop_winners_by_cutoff
WHERE cutoff <= DATE '2025-04-01'
GROUP BY client_id, sale_date
