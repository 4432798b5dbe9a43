WITH
${planned_requests}
SELECT table_name, request_id, row_number() OVER (ORDER BY priority, table_name, request_id) - 1 AS request_number,
       priority, url, templated, data_package_size
FROM planned
