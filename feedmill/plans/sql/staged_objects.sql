-- The staged records that are objects, with their integer, string and number fields by name.
${staged_records},
objects AS (
    SELECT *,
           map(names, [TRY_CAST(regexp_extract(record -> n, '^"?(-?\d+)"?$', 1) AS BIGINT) FOR n IN names]) AS integers,
           map(names, [if(json_type(record -> n) = 'VARCHAR', record ->> n, NULL) FOR n IN names]) AS strings,
           map(names, [TRY_CAST((record -> n)::VARCHAR AS DOUBLE) FOR n IN names]) AS numbers
    FROM (SELECT *, json_keys(record) AS names FROM records WHERE json_type(record) = 'OBJECT')
)
