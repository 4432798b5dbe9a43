WITH
calls AS (
    SELECT a.*, data_package_size, row_number() OVER tries AS try,
           count(*) FILTER (status_code = 200)
               OVER (tries ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes
    FROM (SELECT DISTINCT * FROM http_attempts) a JOIN feed_catalog c USING (table_name)
    WHERE NOT contains(c.url, '<id>')
    WINDOW tries AS (PARTITION BY job_uid, table_name ORDER BY attempt_id)
)
SELECT job_uid, table_name,
       strftime(arg_min(requested_at, try), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(arg_max(requested_at, try), '%Y-%m-%d %H:%M:%S') AS end_time,
       data_package_size,
       count(*) FILTER (status_code = 200 AND json_valid(body)) > 0 AS ok,
       max(body) FILTER (status_code = 200 AND json_valid(body)) AS data,
       list(if(status_code = 200, 'Data was extracted successfully',
               'Status code of response is ' || coalesce(status_code::VARCHAR, 'none')) ORDER BY try) AS logs
FROM calls
WHERE try <= 3 AND successes = 0
GROUP BY job_uid, table_name, data_package_size
