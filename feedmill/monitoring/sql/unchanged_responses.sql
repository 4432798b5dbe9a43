WITH
fetches AS (
    SELECT *, lag(attempt_id) OVER in_order AS previous_attempt_id,
           coalesce(body = lag(body) OVER in_order, false) AS unchanged
    FROM (SELECT DISTINCT * FROM http_attempts WHERE status_code = 200 AND body IS NOT NULL)
    WINDOW in_order AS (PARTITION BY url ORDER BY requested_at, attempt_id)
)
SELECT attempt_id, url, previous_attempt_id, unchanged,
       max(requested_at) FILTER (NOT unchanged) OVER (PARTITION BY url ORDER BY requested_at, attempt_id) AS same_since
FROM fetches
