"""DDL schemas for all tables that the jobs read."""

DRAFT_TYPE = "array<struct<hero_id: bigint, is_pick: boolean, team: int>>"

LOAD_TABLES = {
    "feed_catalog": (
        "table_name string, priority int, url string, id_source string, data_package_size int, "
        "table_name_dwh string, unique_field string, field_map array<struct<source_field: string, "
        "target_column: string, value_type: string, is_key: boolean, transformation: string>>"
    ),
    "load_jobs": "id bigint, uid string, load_date timestamp_ntz",
    "http_attempts": (
        "attempt_id bigint, job_uid string, table_name string, request_id bigint, url string, "
        "requested_at timestamp_ntz, elapsed_ms bigint, status_code int, body string"
    ),
    "service_recording": "call_id bigint, url string, elapsed_ms bigint, status_code int, body string",
    "extract_envelopes": "line_id bigint, received_at timestamp_ntz, envelope string",
    "staged_packages": (
        "id bigint, uid string, package string, job_id bigint, load_date timestamp_ntz, "
        "table_name string, request_id bigint, package_number bigint, packages_total bigint"
    ),
}

WAREHOUSE_TABLES = {
    "teams_dict": "team_id bigint, name string, wins bigint, losses bigint, rating double",
    "pro_players_dict": (
        "account_id bigint, name string, nick string, team_id bigint, fh_unavailable boolean, "
        "full_history_time string"
    ),
    "leagues_dict": "league_id bigint, name string, tier string",
    "heroes_dict": (
        "hero_id bigint, primary_attr string, localized_name string, pro_ban bigint, pro_win bigint, "
        "pro_pick bigint"
    ),
    "pro_matches_fact": (
        "match_id bigint, league_id bigint, start_time timestamp_ntz, duration bigint, series_type bigint, "
        "radiant_team_id bigint, dire_team_id bigint, radiant_score bigint, dire_score bigint, "
        "radiant_win boolean"
    ),
    "matches_dim": (
        "match_id bigint, league_id bigint, patch bigint, region bigint, first_blood_time bigint, "
        f"picks_bans {DRAFT_TYPE}, radiant_xp_adv array<bigint>, radiant_gold_adv array<bigint>"
    ),
    "pro_players_heroes_dim": "account_id bigint, hero_id bigint, games bigint, wins bigint",
    "heroes_matchups_dim": "subject_hero_id bigint, hero_id bigint, games_played bigint, wins bigint",
}

TABLES = LOAD_TABLES | WAREHOUSE_TABLES
