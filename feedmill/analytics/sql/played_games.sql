-- Matches with a result and two different teams, and each of them as seen by either team.
games AS (
    SELECT *, least(radiant_team_id, dire_team_id) AS team_low, greatest(radiant_team_id, dire_team_id) AS team_high,
           if(radiant_win, radiant_team_id, dire_team_id) AS winner
    FROM pro_matches_fact
    WHERE radiant_win IS NOT NULL AND radiant_team_id <> dire_team_id
),
sides AS (
    SELECT *, radiant_team_id AS team_id, dire_team_id AS opponent_id, radiant_win AS won,
           radiant_score - dire_score AS margin
    FROM games
    UNION ALL SELECT *, dire_team_id, radiant_team_id, NOT radiant_win, dire_score - radiant_score FROM games
)
