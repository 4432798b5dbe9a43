WITH
${planned_requests},
last_taken AS (
    SELECT url, try, status_code, if(status_code = 200, TRY_CAST(body AS JSON), NULL) AS payload
    FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY attempt_id) AS try
          FROM (SELECT DISTINCT * FROM http_attempts))
    WHERE try <= 3
    QUALIFY try = coalesce(min(try) FILTER (status_code = 200) OVER (PARTITION BY url),
                           max(try) OVER (PARTITION BY url))
)
SELECT table_name, request_id, url, coalesce(try, 0)::INTEGER AS attempts,
       CASE WHEN try IS NULL THEN 'unanswered'
            WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
            WHEN json_type(payload) IN ('ARRAY', 'OBJECT') THEN 'ok'
            ELSE 'bad_body' END AS outcome,
       CASE json_type(payload) WHEN 'ARRAY' THEN json_array_length(payload)::BIGINT
                               WHEN 'OBJECT' THEN 1 END AS n_records
FROM planned LEFT JOIN last_taken USING (url)
WHERE templated
