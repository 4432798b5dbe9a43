WITH
${staged_objects}
SELECT integers['match_id'] AS match_id, count(*) OVER (PARTITION BY match_id) AS sightings, load_date AS first_seen,
       package_id AS first_package_id,
       CASE WHEN integers['start_time'] BETWEEN -62135596800 AND 253402300799
            THEN floor(epoch(load_date))::BIGINT - integers['start_time'] END AS delay_seconds
FROM objects
WHERE table_name = 'pro_matches' AND load_date IS NOT NULL AND match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY arrival) = 1
