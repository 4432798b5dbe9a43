WITH
${staged_records},
${judged_records}
SELECT table_name, row_key, package_id, pos, job_id, load_date, arrivals FROM latest
