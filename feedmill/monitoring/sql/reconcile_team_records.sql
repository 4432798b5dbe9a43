WITH
${played_games},
counted AS (SELECT team_id, count(*) FILTER (won) AS n_won, count(*) FILTER (NOT won) AS n_lost FROM sides GROUP BY 1)
SELECT team_id, wins AS reported_wins, losses AS reported_losses,
       coalesce(n_won, 0) AS counted_wins, coalesce(n_lost, 0) AS counted_losses,
       CASE WHEN teams_dict.team_id IS NULL THEN 'unknown_team'
            WHEN wins IS NULL OR losses IS NULL THEN 'unreported'
            WHEN counted_wins > wins OR counted_losses > losses THEN 'excess'
            WHEN counted_wins < wins OR counted_losses < losses THEN 'short'
            ELSE 'equal' END AS status
FROM teams_dict FULL JOIN counted USING (team_id)
