SELECT job_uid, table_name, request_id, a.url, priority, status_code AS last_status,
       (count(*) OVER request)::INTEGER AS next_try,
       requested_at + to_milliseconds(coalesce(elapsed_ms, 0) + 5000) AS not_before
FROM (SELECT DISTINCT * FROM http_attempts) a JOIN feed_catalog USING (table_name)
WINDOW request AS (PARTITION BY job_uid, table_name, request_id)
QUALIFY attempt_id = max(attempt_id) OVER request AND next_try < 3
    AND count(*) FILTER (status_code = 200) OVER request = 0
