WITH
${parsed_lines},
logged AS (SELECT *, document -> '$.logs' AS logs FROM headers WHERE stage = 'extract'),
log_entries AS (
    SELECT *, logs -> ('/' || key) AS entry FROM (SELECT *, unnest(json_keys(logs)) AS key FROM logged)
    UNION ALL SELECT *, '', logs FROM logged
)
SELECT table_name, TRY_CAST(regexp_extract(key, '^Try: (\d{1,9})$', 1) AS INTEGER) AS try_number,
       entry ->> '$' AS message, count(*) AS entries, count(n_records) AS with_data, max(received_at) AS last_seen
FROM log_entries
WHERE json_type(entry) = 'VARCHAR'
GROUP BY 1, 2, 3
