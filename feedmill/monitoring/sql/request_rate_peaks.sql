WITH
calls AS (SELECT DISTINCT attempt_id, job_uid, requested_at, status_code FROM http_attempts),
rates AS (
    SELECT *, count(*) OVER (
        PARTITION BY job_uid ORDER BY epoch_us(requested_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM calls
)
SELECT job_uid, count(*) AS attempts, count(*) FILTER (status_code = 429) AS throttled, max(rate) AS peak_per_minute,
       first(requested_at ORDER BY rate DESC, requested_at) AS peak_at
FROM rates
GROUP BY job_uid
