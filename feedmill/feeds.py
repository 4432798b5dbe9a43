"""Mappings from source fields to warehouse columns for the game-statistics service's nine feeds.

Feed-specific jobs use these mappings. Jobs that process all feeds read the catalog.
"""

from feedmill.mappings import REQUEST_ID, Field, Mapping


def _identity_fields(value_type: str, *names: str) -> list[Field]:
    return [Field(name, name, value_type) for name in names]


TEAMS = Mapping(
    feed="teams",
    table="teams_dict",
    unique_field="team_id",
    fields=(
        Field("team_id", "team_id", "bigint", is_key=True),
        *_identity_fields("string", "name"),
        *_identity_fields("bigint", "wins", "losses"),
        *_identity_fields("double", "rating"),
    ),
)

PRO_PLAYERS = Mapping(
    feed="pro_players",
    table="pro_players_dict",
    unique_field="account_id",
    fields=(
        Field("account_id", "account_id", "bigint", is_key=True),
        *_identity_fields("string", "name"),
        Field("personaname", "nick", "string"),
        *_identity_fields("bigint", "team_id"),
        *_identity_fields("boolean", "fh_unavailable"),
        *_identity_fields("string", "full_history_time"),
    ),
)

LEAGUES = Mapping(
    feed="leagues",
    table="leagues_dict",
    unique_field="league_id",
    fields=(
        Field("leagueid", "league_id", "bigint", is_key=True),
        *_identity_fields("string", "name", "tier"),
    ),
)

HEROES = Mapping(
    feed="heroes",
    table="heroes_dict",
    unique_field="hero_id",
    fields=(
        Field("id", "hero_id", "bigint", is_key=True),
        *_identity_fields("string", "primary_attr", "localized_name"),
    ),
)

HERO_STATS = Mapping(
    feed="hero_stats",
    table="heroes_dict",
    unique_field="hero_id",
    fields=(
        Field("id", "hero_id", "bigint", is_key=True),
        *_identity_fields("bigint", "pro_ban", "pro_win", "pro_pick"),
    ),
)

MATCH_ID = Field("match_id", "match_id", "bigint", is_key=True)

PRO_MATCHES = Mapping(
    feed="pro_matches",
    table="pro_matches_fact",
    unique_field="match_id",
    fields=(
        MATCH_ID,
        Field("leagueid", "league_id", "bigint"),
        Field("start_time", "start_time", "epoch", transformation="epoch_to_text"),
        *_identity_fields(
            "bigint", "duration", "series_type", "radiant_team_id", "dire_team_id"
        ),
        *_identity_fields("bigint", "radiant_score", "dire_score"),
        *_identity_fields("boolean", "radiant_win"),
    ),
)

MATCHES = Mapping(
    feed="matches",
    table="matches_dim",
    unique_field="match_id",
    fields=(
        MATCH_ID,
        Field("leagueid", "league_id", "bigint"),
        *_identity_fields("bigint", "patch", "region", "first_blood_time"),
        *_identity_fields("draft", "picks_bans"),
        *_identity_fields("bigints", "radiant_xp_adv", "radiant_gold_adv"),
    ),
)

PRO_PLAYERS_HEROES = Mapping(
    feed="pro_players_heroes",
    table="pro_players_heroes_dim",
    unique_field="account_id",
    fields=(
        Field(REQUEST_ID, "account_id", "bigint", is_key=True),
        Field("hero_id", "hero_id", "bigint", is_key=True),
        *_identity_fields("bigint", "games", "wins"),
    ),
)

HEROES_MATCHUPS = Mapping(
    feed="heroes_matchups",
    table="heroes_matchups_dim",
    unique_field="hero_id",
    fields=(
        Field(REQUEST_ID, "subject_hero_id", "bigint", is_key=True),
        Field("hero_id", "hero_id", "bigint", is_key=True),
        *_identity_fields("bigint", "games_played", "wins"),
    ),
)

ALL_MAPPINGS = (
    TEAMS,
    PRO_PLAYERS,
    LEAGUES,
    HEROES,
    HERO_STATS,
    PRO_MATCHES,
    MATCHES,
    PRO_PLAYERS_HEROES,
    HEROES_MATCHUPS,
)
