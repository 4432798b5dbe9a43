WITH
${played_games},
gaps AS (
    SELECT *, coalesce(start_time > lag(start_time) OVER fixture + INTERVAL 3 HOURS, true) AS opens
    FROM games
    WHERE start_time IS NOT NULL
    WINDOW fixture AS (PARTITION BY league_id, series_type, team_low, team_high ORDER BY start_time, match_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER fixture AS series
    FROM gaps
    WINDOW fixture AS (PARTITION BY league_id, series_type, team_low, team_high ORDER BY start_time, match_id)
)
SELECT min(match_id) FILTER (opens) AS first_match_id, league_id, series_type, team_low, team_high,
       min(start_time) AS started_at, count(*) AS games, count(*) FILTER (winner = team_low) AS low_wins,
       count(*) FILTER (winner = team_high) AS high_wins,
       CASE WHEN low_wins > high_wins THEN team_low WHEN high_wins > low_wins THEN team_high END AS winner_id
FROM numbered
GROUP BY league_id, series_type, team_low, team_high, series
