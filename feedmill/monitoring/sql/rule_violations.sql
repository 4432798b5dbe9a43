WITH
broken (table_name, row_key, rule) AS (
    SELECT 'teams_dict', team_id::VARCHAR, 'negative_record' FROM teams_dict WHERE least(wins, losses) < 0
    UNION ALL SELECT 'teams_dict', team_id, 'blank_name' FROM teams_dict WHERE trim(name, ' ') = ''
    UNION ALL SELECT 'pro_players_dict', account_id, 'blank_name' FROM pro_players_dict WHERE trim(name, ' ') = ''
    UNION ALL SELECT 'leagues_dict', league_id, 'blank_name' FROM leagues_dict WHERE trim(name, ' ') = ''
    UNION ALL SELECT 'leagues_dict', league_id, 'tier_not_lower_case' FROM leagues_dict WHERE tier <> lower(tier)
    UNION ALL SELECT 'heroes_dict', hero_id, 'more_wins_than_picks' FROM heroes_dict WHERE pro_win > pro_pick
    UNION ALL SELECT 'pro_matches_fact', match_id, 'one_team_on_both_sides'
    FROM pro_matches_fact WHERE radiant_team_id = dire_team_id
    UNION ALL SELECT 'pro_matches_fact', match_id, 'implausible_duration'
    FROM pro_matches_fact WHERE duration NOT BETWEEN 1 AND 10800
    UNION ALL SELECT 'pro_matches_fact', match_id, 'negative_score'
    FROM pro_matches_fact WHERE least(radiant_score, dire_score) < 0
    UNION ALL SELECT 'matches_dim', match_id, 'leads_of_unequal_length'
    FROM matches_dim WHERE len(radiant_gold_adv) <> len(radiant_xp_adv)
    UNION ALL SELECT DISTINCT 'matches_dim', match_id, 'hero_drafted_twice'
    FROM (SELECT match_id, unnest(picks_bans).hero_id AS hero_id FROM matches_dim)
    GROUP BY match_id, hero_id HAVING count(hero_id) > 1
    UNION ALL SELECT 'pro_players_heroes_dim', account_id || '/' || hero_id, 'more_wins_than_games'
    FROM pro_players_heroes_dim WHERE wins > games
)
SELECT * FROM broken
