WITH
numbers AS (
    SELECT job_id, table_name, request_id, packages_total, package_number, min(load_date) AS time
    FROM staged_packages
    WHERE job_id IS NOT NULL AND package_number BETWEEN 0 AND packages_total - 1
    GROUP BY ALL
),
responses AS (
    SELECT job_id, table_name, request_id, packages_total, list(package_number) AS seen,
           if(count(time) = packages_total, max(time), NULL) AS completed_at
    FROM numbers
    GROUP BY 1, 2, 3, 4
)
SELECT job_id, table_name, request_id, packages_total, len(seen) AS packages_seen,
       len(seen) = packages_total AS complete,
       [n FOR n IN range(packages_total) IF NOT list_contains(seen, n)][1] AS first_missing, completed_at
FROM responses
