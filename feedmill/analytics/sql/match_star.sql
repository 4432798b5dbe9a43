WITH
hero_names AS (SELECT map(list(hero_id), list(localized_name)) AS name_of FROM heroes_dict)
SELECT f.match_id, strftime(start_time, '%Y-%m') AS start_month, radiant_win, duration, l.name AS league_name, tier,
       r.name AS radiant_name, d.name AS dire_name, patch, first_blood_time,
       [name_of[e.hero_id] FOR e IN picks_bans IF e.is_pick AND e.team = 0] AS radiant_heroes,
       [name_of[e.hero_id] FOR e IN picks_bans IF e.is_pick AND e.team = 1] AS dire_heroes
FROM hero_names, pro_matches_fact f
LEFT JOIN matches_dim m ON m.match_id = f.match_id
LEFT JOIN leagues_dict l ON l.league_id = f.league_id
LEFT JOIN teams_dict r ON r.team_id = radiant_team_id
LEFT JOIN teams_dict d ON d.team_id = dire_team_id
