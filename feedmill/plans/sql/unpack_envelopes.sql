WITH
${parsed_lines},
timed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END
        FOR t IN [document ->> '$.start_time', document ->> '$.end_time']] AS times
    FROM headers
)
SELECT line_id, readable, stage, times[1] AS start_time, times[2] AS end_time, table_name, job_uid, id AS job_id,
       request_id, size AS data_package_size, n_records,
       CASE WHEN size > 0 THEN ((n_records::HUGEINT + size - 1) // size)::BIGINT END AS packages_total
FROM timed LEFT JOIN load_jobs ON uid = job_uid
