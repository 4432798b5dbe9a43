-- One row per element of a staged package, numbered in order of arrival.
${staged_arrays},
records AS (
    SELECT *, row_number() OVER (ORDER BY load_date NULLS FIRST, package_id, pos) AS arrival
    FROM (
        SELECT id AS package_id, table_name, job_id, load_date, request_id,
               generate_subscripts(elements, 1) - 1 AS pos, unnest(elements) AS record
        FROM staged_arrays
    )
)
