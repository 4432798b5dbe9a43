-- Staged packages with their elements as a list, which is null if the text is no JSON array.
staged_arrays AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(package AS JSON)) = 'ARRAY'
                   THEN json_extract(package, '$[*]') END AS elements
    FROM staged_packages
)
