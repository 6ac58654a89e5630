SELECT crm_name, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start,
       count(*) AS calls,
       count(*) - count(http_status) AS no_answer,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 500) AS server_errors,
       count(*) FILTER (http_status IS DISTINCT FROM 200) / count(*) AS failure_share
FROM (SELECT crm_name, fetched_at, http_status, unnest([0, 15, 30, 45]) AS back FROM api_pages)
GROUP BY crm_name, window_start
