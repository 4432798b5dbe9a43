SELECT id, table_name, id <> kept_id AS deleted, kept_id
FROM (
    SELECT *, if(job_id IS NULL, id, max(id) OVER copies) AS kept_id
    FROM staged_packages
    WINDOW copies AS (PARTITION BY job_id, table_name, request_id, package_number, package)
)
