WITH
${planned_requests},
aged AS (
    SELECT *, (SELECT max(load_date) FROM staged_packages s
               WHERE s.table_name = p.table_name AND s.request_id IS NOT DISTINCT FROM p.request_id) AS last_staged
    FROM planned p
)
SELECT table_name, request_id,
       row_number() OVER (ORDER BY last_staged NULLS FIRST, priority, table_name, request_id) - 1 AS request_number,
       url, last_staged
FROM aged
WHERE last_staged IS NULL OR last_staged < TIMESTAMP '2024-03-15' - INTERVAL 7 DAYS
