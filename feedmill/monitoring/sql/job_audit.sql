WITH
${staged_arrays}
SELECT j.id AS job_id, j.uid, count(p.id) AS packages, count(DISTINCT table_name) AS feeds,
       count(DISTINCT (table_name, request_id)) FILTER (p.id IS NOT NULL) AS responses,
       coalesce(sum(len(elements)), 0)::BIGINT AS records, max(p.load_date) AS last_load_date,
       (floor(epoch(max(p.load_date))) - floor(epoch(j.load_date)))::BIGINT AS run_seconds
FROM load_jobs j FULL JOIN staged_arrays p ON p.job_id = j.id
GROUP BY j.id, j.uid, j.load_date
