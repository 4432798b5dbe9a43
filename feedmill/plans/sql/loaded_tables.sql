-- The warehouse after all staged feeds have been loaded.
${feed_rows},
loaded_teams AS (FROM new_teams UNION ALL FROM teams_dict ANTI JOIN new_teams USING (team_id)),
loaded_players AS (FROM new_players UNION ALL FROM pro_players_dict ANTI JOIN new_players USING (account_id)),
loaded_leagues AS (FROM new_leagues UNION ALL FROM leagues_dict ANTI JOIN new_leagues USING (league_id)),
loaded_summaries AS (FROM new_summaries UNION ALL FROM pro_matches_fact ANTI JOIN new_summaries USING (match_id)),
loaded_details AS (FROM new_details UNION ALL FROM matches_dim ANTI JOIN new_details USING (match_id)),
loaded_pools AS (FROM new_pools UNION ALL FROM pro_players_heroes_dim ANTI JOIN new_pools USING (account_id, hero_id)),
loaded_hero_names AS (
    FROM new_heroes
    UNION ALL SELECT hero_id, primary_attr, localized_name FROM heroes_dict ANTI JOIN new_heroes USING (hero_id)
),
loaded_hero_counts AS (
    FROM new_hero_stats
    UNION ALL SELECT hero_id, pro_ban, pro_win, pro_pick FROM heroes_dict ANTI JOIN new_hero_stats USING (hero_id)
)
