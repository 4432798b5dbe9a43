WITH
pointers (reference, target, missing_id) AS (
    SELECT 'pro_matches_fact.league_id', 'league', league_id FROM pro_matches_fact
    UNION ALL SELECT 'matches_dim.league_id', 'league', league_id FROM matches_dim
    UNION ALL SELECT 'pro_matches_fact.radiant_team_id', 'team', radiant_team_id FROM pro_matches_fact
    UNION ALL SELECT 'pro_matches_fact.dire_team_id', 'team', dire_team_id FROM pro_matches_fact
    UNION ALL SELECT 'pro_players_dict.team_id', 'team', team_id FROM pro_players_dict
    UNION ALL SELECT 'pro_matches_fact.match_id', 'details', match_id FROM pro_matches_fact
    UNION ALL SELECT 'matches_dim.match_id', 'summary', match_id FROM matches_dim
    UNION ALL SELECT 'pro_players_heroes_dim.account_id', 'player', account_id FROM pro_players_heroes_dim
    UNION ALL SELECT 'pro_players_heroes_dim.hero_id', 'hero', hero_id FROM pro_players_heroes_dim
    UNION ALL SELECT 'matches_dim.picks_bans', 'hero', unnest(list_distinct([e.hero_id FOR e IN picks_bans]))
    FROM matches_dim
),
known (target, missing_id) AS (
    SELECT 'league', league_id FROM leagues_dict
    UNION ALL SELECT 'team', team_id FROM teams_dict
    UNION ALL SELECT 'details', match_id FROM matches_dim
    UNION ALL SELECT 'summary', match_id FROM pro_matches_fact
    UNION ALL SELECT 'player', account_id FROM pro_players_dict
    UNION ALL SELECT 'hero', hero_id FROM heroes_dict
)
SELECT reference, missing_id, count(*) AS n_rows
FROM pointers ANTI JOIN known USING (target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY 1, 2
