"""Scouting analytics: hero preferences by player and roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.analytics.games import read_hero_pools
from feedmill.operators.keyed import collect_ordered_list, top_n_per_key
from feedmill.sources.tables import read_table


def signature_heroes(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each player's ``top`` heroes, ranked by games then wins, with their share of the player's games."""
    pools = read_hero_pools(spark, data_dir)
    rank_order = [F.desc("games"), F.desc_nulls_last("wins"), F.asc("hero_id")]
    totals = pools.groupBy("account_id").agg(
        F.sum(F.col("games").cast("double")).alias("all_games")
    )
    nicknames = read_table(spark, data_dir, "pro_players_dict").select(
        "account_id", "nick"
    )
    hero_names = read_table(spark, data_dir, "heroes_dict").select(
        "hero_id", F.col("localized_name").alias("hero_name")
    )
    game_share = (F.col("games") / F.col("all_games")).alias("game_share")
    return (
        top_n_per_key(pools, ["account_id"], rank_order, top, "hero_rank")
        .join(totals, "account_id")
        .join(nicknames, "account_id", "left")
        .join(hero_names, "hero_id", "left")
        .select(
            "account_id",
            "hero_rank",
            "hero_id",
            "games",
            "wins",
            game_share,
            "nick",
            "hero_name",
        )
    )


def team_hero_pool(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Compute each roster's hero pool size, shared hero count and ``top`` most played heroes.

    ``concentration`` is the Herfindahl index (sum of the heroes' squared game shares): 1 for a
    single hero, near 0 for an even distribution over many heroes.
    """
    rosters = read_table(spark, data_dir, "pro_players_dict").select(
        "account_id", "team_id"
    )
    team_names = read_table(spark, data_dir, "teams_dict").select(
        "team_id", F.col("name").alias("team_name")
    )
    pools = read_hero_pools(spark, data_dir)
    active_players = rosters.join(pools.select("account_id").distinct(), "account_id")
    player_counts = active_players.groupBy("team_id").agg(F.count("*").alias("players"))

    per_hero = (
        pools.join(rosters, "account_id")
        .groupBy("team_id", "hero_id")
        .agg(F.sum("games").alias("games"), F.count("*").alias("played_by"))
    )
    pool_stats = per_hero.groupBy("team_id").agg(
        F.count("*").alias("heroes"),
        F.sum("games").alias("games"),
        F.count_if(F.col("played_by") >= 2).alias("shared_heroes"),
        (F.sum(F.pow("games", 2)) / F.pow(F.sum("games"), 2)).alias("concentration"),
    )
    top_heroes = (
        top_n_per_key(
            per_hero, ["team_id"], [F.desc("games"), F.asc("hero_id")], top, "rank"
        )
        .groupBy("team_id")
        .agg(collect_ordered_list("hero_id", "rank").alias("top_heroes"))
    )
    return (
        team_names.join(player_counts, "team_id")
        .join(pool_stats, "team_id")
        .join(top_heroes, "team_id")
        .select(
            "team_id",
            "team_name",
            "players",
            "heroes",
            "games",
            "shared_heroes",
            "top_heroes",
            "concentration",
        )
    )
