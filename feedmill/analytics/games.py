"""Shared analytics helpers for games, lineups, per-minute leads and hero pools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.sources.tables import read_table

RADIANT, DIRE = 0, 1
TEAM_PAIR_COLUMNS = ["team_low", "team_high"]


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read matches that have a result and two distinct, non-null team ids.

    Adds ``winner_id`` and ``loser_id``, plus ``team_low``, ``team_high`` and ``low_won``,
    which describe the team pair regardless of which side each played.
    """
    matches = read_table(spark, data_dir, "pro_matches_fact")
    return matches.filter(
        "radiant_win is not null and radiant_team_id != dire_team_id"
    ).selectExpr(
        "*",
        "if(radiant_win, radiant_team_id, dire_team_id) as winner_id",
        "if(radiant_win, dire_team_id, radiant_team_id) as loser_id",
        "least(radiant_team_id, dire_team_id) as team_low",
        "greatest(radiant_team_id, dire_team_id) as team_high",
        "radiant_win = (radiant_team_id < dire_team_id) as low_won",
    )


def explode_team_games(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per team, adding ``team_id``, ``opponent_id``, ``won`` and ``is_radiant``."""
    return games.selectExpr(
        "*",
        "stack(2, radiant_team_id, dire_team_id, radiant_win, true, dire_team_id, radiant_team_id, not radiant_win,"
        " false) as (team_id, opponent_id, won, is_radiant)",
    )


def read_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each match's ``radiant`` and ``dire`` picks as sorted, distinct hero ids; empty if there is no draft."""
    details = read_table(spark, data_dir, "matches_dim")
    return details.select(
        "match_id",
        "patch",
        "region",
        picked_heroes(RADIANT).alias("radiant"),
        picked_heroes(DIRE).alias("dire"),
    )


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``match_id`` and ``radiant_win`` for matches that have a result."""
    return (
        read_table(spark, data_dir, "pro_matches_fact")
        .select("match_id", "radiant_win")
        .dropna()
    )


def picked_heroes(team: int) -> Column:
    """Return the sorted, distinct hero ids that ``team`` picked in ``picks_bans``."""
    picks = F.expr(
        f"filter(picks_bans, entry -> entry.is_pick and entry.team = {team}).hero_id"
    )
    return F.sort_array(F.array_distinct(F.array_compact(F.coalesce(picks, F.array()))))


def read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each match's patch and radiant's per-minute gold and experience leads."""
    details = read_table(spark, data_dir, "matches_dim", spread=True)
    return details.select("match_id", "patch", "radiant_gold_adv", "radiant_xp_adv")


def explode_minutes(matches: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per ``game_minute`` with non-null ``gold``, including nullable ``xp`` and ``keep_cols``."""
    leads = F.arrays_zip(
        F.col("radiant_gold_adv").alias("gold"),
        F.coalesce("radiant_xp_adv", F.array()).alias("xp"),
    )
    exploded = matches.select(
        *keep_cols, F.posexplode(leads).alias("game_minute", "lead")
    )
    return exploded.select(*keep_cols, "game_minute", "lead.*").filter(
        F.isnotnull("gold")
    )


def read_hero_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read player-hero pairs with at least one game played."""
    return read_table(spark, data_dir, "pro_players_heroes_dim").filter("games > 0")
