WITH
${played_games},
pairs AS (
    SELECT team_low, team_high, count(*) AS games, count(*) FILTER (winner = team_low) AS low_wins,
           count(*) FILTER (winner = team_high) AS high_wins,
           first(match_id ORDER BY start_time DESC NULLS LAST, match_id DESC) AS last_match_id,
           list(winner ORDER BY start_time DESC NULLS LAST, match_id DESC) AS winners
    FROM games
    GROUP BY 1, 2
)
SELECT * EXCLUDE (winners), winners[1] AS last_winner_id,
       coalesce(list_position([w = winners[1] FOR w IN winners], false) - 1, games) AS streak
FROM pairs
