-- The distinct envelope lines; `document` is null unless the line is a JSON object.
lines AS (
    SELECT line_id, received_at,
           CASE WHEN json_type(TRY_CAST(envelope AS JSON)) = 'OBJECT' THEN envelope::JSON END AS document
    FROM (SELECT DISTINCT * FROM extract_envelopes)
),
headers AS (
    SELECT *, document IS NOT NULL AS readable,
           if(json_type(document, '$.stage') = 'VARCHAR', document ->> '$.stage', NULL) AS stage,
           if(json_type(document, '$.meta.table_name') = 'VARCHAR', document ->> '$.meta.table_name', NULL)
               AS table_name,
           if(json_type(document, '$.meta.job_uid') = 'VARCHAR', lower(document ->> '$.meta.job_uid'), NULL) AS job_uid,
           TRY_CAST(regexp_extract(document -> '$.meta.request_id', '^"?(-?\d+)"?$', 1) AS BIGINT) AS request_id,
           TRY_CAST(regexp_extract(document -> '$.meta.data_package_size', '^"?(-?\d+)"?$', 1) AS BIGINT) AS size,
           CASE json_type(document, '$.data')
               WHEN 'ARRAY' THEN json_array_length(document, '$.data')::BIGINT WHEN 'OBJECT' THEN 1 END AS n_records
    FROM lines
)
