WITH
${staged_arrays}
SELECT load_date::DATE AS load_day, table_name, count(*) AS packages,
       coalesce(sum(len(elements)), 0)::BIGINT AS records,
       count(DISTINCT job_id) AS jobs, min(id) AS first_id, max(id) AS last_id
FROM staged_arrays
WHERE load_date < DATE '2024-03-15' - 60
GROUP BY 1, 2
