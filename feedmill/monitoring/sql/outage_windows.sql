WITH
calls AS (
    SELECT job_uid, date_trunc('hour', requested_at) AS hour, coalesce(status_code >= 500, true) AS down
    FROM (SELECT DISTINCT * FROM http_attempts)
),
bad_hours AS (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS outage
    FROM calls GROUP BY hour HAVING avg(down::INTEGER) > 0.5
)
SELECT min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end, count(*) AS attempts,
       count(*) FILTER (down) AS down_attempts, count(DISTINCT job_uid) FILTER (down) AS jobs_hit
FROM calls JOIN bad_hours USING (hour)
GROUP BY outage
