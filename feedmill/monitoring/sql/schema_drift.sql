WITH
${staged_records},
expected AS (
    SELECT table_name, [f.source_field FOR f IN field_map IF f.source_field <> '<id>'] AS sources FROM feed_catalog
),
seen AS (
    SELECT table_name, load_date, record, sources, unnest(list_distinct(json_keys(record) || sources)) AS field
    FROM records
    JOIN expected USING (table_name)
    WHERE json_type(record) = 'OBJECT'
)
SELECT table_name, field,
       CASE WHEN NOT list_contains(json_keys(record), field) THEN 'absent'
            WHEN json_type(record, field) = 'VARCHAR' THEN 'string'
            WHEN json_type(record, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(record, field)) END AS kind,
       list_contains(sources, field) AS mapped, count(*) AS records,
       min(load_date) AS first_seen, max(load_date) AS last_seen
FROM seen
GROUP BY 1, 2, 3, 4
