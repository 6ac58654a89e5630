-- uses: analytics_sync_check
WITH taken AS (
    SELECT *, greatest(wh_count, an_count) AS r,
           sync_pass AND sale_date <= DATE '2025-03-16' AS learns
    FROM analytics_sync_check
    WHERE difference IS NOT NULL
), fitted AS (
    SELECT *,
           (coalesce(sum(difference) FILTER (learns) OVER (PARTITION BY client_id), 0)
            + 1000 * (SELECT coalesce(sum(difference) / nullif(sum(r), 0), 0.01) FROM taken WHERE learns))
           / (coalesce(sum(r) FILTER (learns) OVER (PARTITION BY client_id), 0) + 1000) AS fitted_rate
    FROM taken
)
SELECT client_id, sale_date, difference, fitted_rate,
       greatest(5, fitted_rate * r + 1.65 * sqrt(fitted_rate * r)) AS fitted_allowed,
       difference <= fitted_allowed AS fitted_pass,
       sync_pass AS default_pass
FROM fitted
WHERE sale_date > DATE '2025-03-16'
