WITH
${staged_ratings},
matches AS (
    SELECT integers['match_id'] AS match_id, integers['start_time'] AS start_epoch,
           integers['radiant_team_id'] AS radiant_team_id, integers['dire_team_id'] AS dire_team_id
    FROM objects
    WHERE table_name = 'pro_matches' AND load_date IS NOT NULL AND match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY arrival DESC) = 1
)
SELECT *,
       (SELECT arg_max(rating, arrival) FROM ratings
        WHERE team_id = radiant_team_id AND floor(epoch(load_date)) <= start_epoch) AS radiant_rating,
       (SELECT arg_max(rating, arrival) FROM ratings
        WHERE team_id = dire_team_id AND floor(epoch(load_date)) <= start_epoch) AS dire_rating
FROM matches
