-- The last good staged record per key of each feed, as a row of its table.
${staged_records},
${judged_records},
new_teams AS (
    SELECT unnest(from_json(mapped, '{"team_id": "BIGINT", "name": "VARCHAR", "wins": "BIGINT", "losses": "BIGINT",
        "rating": "DOUBLE"}'))
    FROM latest WHERE table_name = 'teams'
),
new_players AS (
    SELECT unnest(from_json(mapped, '{"account_id": "BIGINT", "name": "VARCHAR", "nick": "VARCHAR",
        "team_id": "BIGINT", "fh_unavailable": "BOOLEAN", "full_history_time": "VARCHAR"}'))
    FROM latest WHERE table_name = 'pro_players'
),
new_leagues AS (
    SELECT unnest(from_json(mapped, '{"league_id": "BIGINT", "name": "VARCHAR", "tier": "VARCHAR"}'))
    FROM latest WHERE table_name = 'leagues'
),
new_heroes AS (
    SELECT unnest(from_json(mapped, '{"hero_id": "BIGINT", "primary_attr": "VARCHAR", "localized_name": "VARCHAR"}'))
    FROM latest WHERE table_name = 'heroes'
),
new_hero_stats AS (
    SELECT unnest(from_json(mapped, '{"hero_id": "BIGINT", "pro_ban": "BIGINT", "pro_win": "BIGINT",
        "pro_pick": "BIGINT"}'))
    FROM latest WHERE table_name = 'hero_stats'
),
new_summaries AS (
    SELECT * REPLACE (make_timestamp(start_time * 1000000) AS start_time)
    FROM (
        SELECT unnest(from_json(mapped, '{"match_id": "BIGINT", "league_id": "BIGINT", "start_time": "BIGINT",
            "duration": "BIGINT", "series_type": "BIGINT", "radiant_team_id": "BIGINT", "dire_team_id": "BIGINT",
            "radiant_score": "BIGINT", "dire_score": "BIGINT", "radiant_win": "BOOLEAN"}'))
        FROM latest WHERE table_name = 'pro_matches'
    )
),
new_details AS (
    SELECT unnest(from_json(mapped, '{"match_id": "BIGINT", "league_id": "BIGINT", "patch": "BIGINT",
        "region": "BIGINT", "first_blood_time": "BIGINT",
        "picks_bans": [{"hero_id": "BIGINT", "is_pick": "BOOLEAN", "team": "INTEGER"}],
        "radiant_xp_adv": ["BIGINT"], "radiant_gold_adv": ["BIGINT"]}'))
    FROM latest WHERE table_name = 'matches'
),
new_pools AS (
    SELECT unnest(from_json(mapped, '{"account_id": "BIGINT", "hero_id": "BIGINT", "games": "BIGINT",
        "wins": "BIGINT"}'))
    FROM latest WHERE table_name = 'pro_players_heroes'
),
new_matchups AS (
    SELECT unnest(from_json(mapped, '{"subject_hero_id": "BIGINT", "hero_id": "BIGINT", "games_played": "BIGINT",
        "wins": "BIGINT"}'))
    FROM latest WHERE table_name = 'heroes_matchups'
)
