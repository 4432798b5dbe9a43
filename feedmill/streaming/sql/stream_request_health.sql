SELECT table_name, date_trunc('hour', requested_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status_code = 200) AS succeeded, count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code IS NULL) AS unanswered,
       attempts - succeeded - throttled - unanswered AS other_failures, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM http_attempts)
GROUP BY 1, 2
