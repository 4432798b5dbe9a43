WITH
${played_games},
earlier AS (
    SELECT g.match_id, g.team_id, g.opponent_id, g.won, e.won AS won_then,
           epoch_us(g.start_time) - epoch_us(e.start_time) AS micros_ago,
           row_number() OVER (
               PARTITION BY g.match_id, g.team_id ORDER BY e.start_time DESC, e.match_id DESC) AS games_ago
    FROM sides g LEFT JOIN sides e ON e.team_id = g.team_id AND e.start_time < g.start_time
    WHERE g.start_time IS NOT NULL
)
SELECT match_id, team_id, opponent_id, won, count(won_then) AS prior_games, count(*) FILTER (won_then) AS prior_wins,
       avg(won_then::INTEGER) FILTER (games_ago <= 10) AS last10_win_rate, min(micros_ago) // 1000000 AS rest_seconds,
       count(*) FILTER (micros_ago <= 30 * 86400000000) AS games_30d
FROM earlier
GROUP BY 1, 2, 3, 4
