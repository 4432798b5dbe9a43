WITH
${loaded_tables},
loaded_heroes AS (FROM loaded_hero_names FULL JOIN loaded_hero_counts USING (hero_id)),
compared (table_name_dwh, existed, differs) AS (
    SELECT 'teams_dict', b.team_id IS NOT NULL, a IS DISTINCT FROM b
    FROM loaded_teams a LEFT JOIN teams_dict b ON a.team_id = b.team_id
    UNION ALL SELECT 'pro_players_dict', b.account_id IS NOT NULL, a IS DISTINCT FROM b
    FROM loaded_players a LEFT JOIN pro_players_dict b ON a.account_id = b.account_id
    UNION ALL SELECT 'leagues_dict', b.league_id IS NOT NULL, a IS DISTINCT FROM b
    FROM loaded_leagues a LEFT JOIN leagues_dict b ON a.league_id = b.league_id
    UNION ALL SELECT 'heroes_dict', b.hero_id IS NOT NULL, a IS DISTINCT FROM b
    FROM loaded_heroes a LEFT JOIN heroes_dict b ON a.hero_id = b.hero_id
    UNION ALL SELECT 'pro_matches_fact', b.match_id IS NOT NULL, a IS DISTINCT FROM b
    FROM loaded_summaries a LEFT JOIN pro_matches_fact b ON a.match_id = b.match_id
    UNION ALL SELECT 'matches_dim', b.match_id IS NOT NULL, a IS DISTINCT FROM b
    FROM loaded_details a LEFT JOIN matches_dim b ON a.match_id = b.match_id
    UNION ALL SELECT 'pro_players_heroes_dim', b.hero_id IS NOT NULL, a IS DISTINCT FROM b
    FROM loaded_pools a LEFT JOIN pro_players_heroes_dim b ON a.account_id = b.account_id AND a.hero_id = b.hero_id
    UNION ALL SELECT 'heroes_matchups_dim', false, true FROM new_matchups
),
rejections AS (
    SELECT table_name_dwh, count(reason) AS rejected FROM feed_catalog LEFT JOIN judged USING (table_name) GROUP BY ALL
)
SELECT table_name_dwh, count(*) FILTER (existed) AS rows_before, count(*) FILTER (NOT existed) AS inserted,
       count(*) FILTER (existed AND differs) AS updated, count(existed) AS rows_after, rejected
FROM rejections LEFT JOIN compared USING (table_name_dwh)
GROUP BY table_name_dwh, rejected
