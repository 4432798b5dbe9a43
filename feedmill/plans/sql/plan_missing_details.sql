WITH
${staged_objects},
missing AS (
    SELECT match_id FROM pro_matches_fact
    UNION SELECT integers['match_id'] FROM objects WHERE table_name = 'pro_matches'
    EXCEPT SELECT match_id FROM matches_dim
    EXCEPT SELECT request_id FROM staged_packages WHERE table_name = 'matches'
)
SELECT match_id, replace((SELECT url FROM feed_catalog WHERE table_name = 'matches'), '<id>', match_id::VARCHAR) AS url,
       match_id IN (SELECT match_id FROM pro_matches_fact) AS in_warehouse,
       (SELECT count(DISTINCT attempt_id) FROM http_attempts
        WHERE table_name = 'matches' AND request_id = match_id) AS earlier_attempts
FROM missing
WHERE match_id IS NOT NULL
