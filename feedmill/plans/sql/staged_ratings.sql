-- Every dated sighting of a team's rating.
${staged_objects},
ratings AS (
    SELECT integers['team_id'] AS team_id, numbers['rating'] AS rating, load_date, arrival
    FROM objects
    WHERE table_name = 'teams' AND load_date IS NOT NULL AND team_id IS NOT NULL AND rating IS NOT NULL
)
