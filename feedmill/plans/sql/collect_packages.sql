WITH
${staged_arrays},
kept AS (
    SELECT *, count(*) OVER copies - 1 AS repeats
    FROM staged_arrays
    WHERE job_id IS NOT NULL
    WINDOW copies AS (PARTITION BY job_id, table_name, request_id, package_number)
    QUALIFY id = max(id) OVER copies
),
responses AS (
    SELECT job_id, table_name, request_id, list(id ORDER BY package_number) AS package_ids,
           sum(repeats)::BIGINT AS n_repeats, max(packages_total) AS packages_total, list(package_number) AS numbers,
           flatten(list(coalesce(elements, []) ORDER BY package_number)) AS elements
    FROM kept
    GROUP BY job_id, table_name, request_id
)
SELECT job_id, table_name, request_id, package_ids, n_repeats, packages_total,
       len([n FOR n IN range(packages_total) IF NOT list_contains(numbers, n)]) AS n_missing,
       len(elements) AS n_records, to_json(elements)::VARCHAR AS data
FROM responses
