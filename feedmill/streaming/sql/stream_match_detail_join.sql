WITH
${staged_objects},
sightings AS (SELECT DISTINCT table_name, package_id, integers['match_id'] AS match_id, load_date FROM objects)
SELECT s.match_id, s.package_id AS summary_package_id, d.package_id AS detail_package_id,
       (floor(epoch(d.load_date)) - floor(epoch(s.load_date)))::BIGINT AS lag_seconds
FROM sightings s JOIN sightings d ON d.match_id = s.match_id
WHERE s.table_name = 'pro_matches' AND d.table_name = 'matches'
  AND d.load_date BETWEEN s.load_date - INTERVAL 24 HOURS AND s.load_date + INTERVAL 24 HOURS
