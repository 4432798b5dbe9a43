WITH
${parsed_lines},
problems AS (
    SELECT line_id, received_at, unnest(if(readable, [
        if(n_records IS NULL, 'bad_data', NULL),
        if(size > 0, NULL, 'bad_size'),
        if(table_name IN (SELECT table_name FROM feed_catalog), NULL, 'unknown_feed'),
        if(job_uid IN (SELECT uid FROM load_jobs), NULL, 'unknown_job')
    ], ['not_object'])) AS reason
    FROM headers
)
SELECT line_id, reason, reason NOT LIKE 'unknown%' AS blocking, received_at FROM problems WHERE reason IS NOT NULL
