WITH
${played_games},
results AS (
    SELECT league_id, team_id, name AS team_name, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           coalesce(sum(margin), 0)::BIGINT AS score_diff
    FROM sides LEFT JOIN teams_dict USING (team_id)
    WHERE league_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY league_id ORDER BY wins DESC, losses, score_diff DESC) AS place FROM results
