SELECT *, sum(notices) OVER (PARTITION BY feed ORDER BY lag_days)
          / sum(notices) OVER (PARTITION BY feed) AS arrived_share
FROM (
    SELECT feed, (received_at::date - event_date)::int AS lag_days, count(*) AS notices
    FROM dispute_events
    WHERE feed IN ('alert', 'chargeback') AND lag_days IS NOT NULL
    GROUP BY ALL
)
