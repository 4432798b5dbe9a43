-- Each of `records` checked against the catalog: its verdict, its key and its values by target column.
mapped_fields AS (
    SELECT table_name, generate_subscripts(field_map, 1) AS place, unnest(field_map, recursive := true)
    FROM feed_catalog
),
field_values AS (
    SELECT *, nullif(if(source_field = '<id>', request_id::VARCHAR, (record -> source_field)::VARCHAR), 'null') AS value
    FROM records JOIN mapped_fields USING (table_name)
),
field_checks AS (
    SELECT *, value IS NULL OR coalesce(CASE value_type
        WHEN 'bigint' THEN whole IS NOT NULL
        WHEN 'epoch' THEN whole BETWEEN -62135596800 AND 253402300799
        WHEN 'double' THEN whole IS NOT NULL OR json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        WHEN 'string' THEN json_type(value) = 'VARCHAR'
        WHEN 'boolean' THEN json_type(value) = 'BOOLEAN'
        WHEN 'bigints' THEN json_type(value) = 'ARRAY' AND len([
            e FOR e IN elements IF TRY_CAST(regexp_extract(e, '^"?(-?\d+)"?$', 1) AS BIGINT) IS NULL]) = 0
        WHEN 'draft' THEN json_type(value) = 'ARRAY' AND len([
            e FOR e IN elements IF json_type(e) <> 'OBJECT'
                OR json_type(e -> 'is_pick') NOT IN ('BOOLEAN', 'NULL')
                OR (e ->> 'hero_id') IS NOT NULL
                    AND TRY_CAST(regexp_extract(e -> 'hero_id', '^"?(-?\d+)"?$', 1) AS BIGINT) IS NULL
                OR (e ->> 'team') IS NOT NULL
                    AND TRY_CAST(regexp_extract(e -> 'team', '^"?(-?\d+)"?$', 1) AS INTEGER) IS NULL]) = 0
    END, false) AS fits
    FROM (
        SELECT *, TRY_CAST(regexp_extract(value, '^"?(-?\d+)"?$', 1) AS BIGINT) AS whole,
               [e FOR e IN json_extract(value, '$[*]') IF json_type(e) <> 'NULL'] AS elements
        FROM field_values
    )
),
judged AS (
    SELECT records.*, row_key, mapped,
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN NOT fits THEN 'bad_value'
                WHEN unkeyed THEN 'null_key' END AS reason
    FROM records
    JOIN (
        SELECT arrival, bool_and(fits) AS fits, bool_or(is_key AND value IS NULL) AS unkeyed,
               string_agg(whole::VARCHAR, '/' ORDER BY place) FILTER (is_key) AS row_key,
               json_group_object(target_column, value::JSON) AS mapped
        FROM field_checks
        GROUP BY arrival
    ) USING (arrival)
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS arrivals
    FROM judged
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY arrival DESC) = 1
)
