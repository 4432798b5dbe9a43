"""Point-in-time history built from repeated extracts of a feed in staging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.feeds import PRO_MATCHES, PRO_PLAYERS, TEAMS
from feedmill.functions.times import epoch_seconds
from feedmill.mappings import Field
from feedmill.operators.keyed import latest_per_key
from feedmill.operators.ordered import OrderedGroups, as_of_join, with_rank
from feedmill.operators.records import arrival_order, extract_staged_fields
from feedmill.sources.folders import Scratch
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store, read_table


def player_team_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each player's team memberships to ``player_team_history`` as contiguous SCD Type 2 periods.

    A period spans consecutive extracts with the same team. Periods are ordered by extraction
    time rather than write time, and rejoining an earlier team starts a new period.
    """
    store = Store(spark, data_dir, out_dir)
    staged_players = _read_dated_objects(
        spark, data_dir, PRO_PLAYERS.feed, "account_id", "team_id"
    ).dropna(subset=["account_id"])
    observations = staged_players.groupBy("account_id", "load_date").agg(
        F.max_by("team_id", "arrival").alias("team_id")
    )
    runs = OrderedGroups.of(observations, ["account_id"], ["load_date"]).runs(
        watched=F.col("team_id"),
        breaks=~F.equal_null("team_id", "previous.value"),
        label=F.col("load_date"),
    )
    # Each observation counts toward its own period; the first in a period also closes the previous one.
    period_events = F.array(
        F.struct(F.col("run").alias("valid_from"), F.lit(False).alias("ends")),
        F.when(
            F.col("starts_run"),
            F.struct(
                F.col("earlier_run").alias("valid_from"), F.lit(True).alias("ends")
            ),
        ),
    )
    is_period_end = F.col("ends")
    periods = (
        runs.select("account_id", "team_id", "load_date", F.inline(period_events))
        .filter(F.isnotnull("valid_from"))
        .groupBy("account_id", "valid_from")
        .agg(
            F.max(F.when(is_period_end, F.col("load_date"))).alias("valid_to"),
            F.max(F.when(~is_period_end, F.col("team_id"))).alias("team_id"),
            (~F.bool_or(is_period_end)).alias("is_current"),
            F.count_if(~is_period_end).alias("sightings"),
        )
    )
    history = store.table("player_team_history")
    history.replace(periods)
    return history.read()


def team_weekly_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = date(2023, 12, 18),
    last: date = date(2024, 3, 18),
) -> DataFrame:
    """Snapshot each team's rating and rank as of the start of each Monday from ``first`` to ``last``.

    Ratings are forward-filled, and ties share a rank. ``team_snapshots`` is partitioned by
    date; each run overwrites and returns only the partitions for its own dates.
    """
    if first.weekday() or last.weekday() or first > last:
        raise ValueError(
            f"snapshots run from one Monday to the same or a later one, not from {first} to {last}"
        )
    store = Store(spark, data_dir, out_dir)
    effective_date = F.greatest(
        F.next_day(F.to_date("load_date"), "Monday"), F.lit(first)
    )
    ratings = (
        _read_ratings(spark, data_dir)
        .withColumn("shows_from", effective_date)
        .filter(F.col("shows_from") <= last)
    )
    weekly_ratings = latest_per_key(ratings, ["team_id", "shows_from"], "arrival")
    # Each team has at most one row per week here, so the window stays small regardless of extract frequency.
    next_effective_date = F.lead("shows_from").over(
        Window.partitionBy("team_id").orderBy("shows_from")
    )
    snapshot_dates = F.sequence(
        "shows_from",
        F.coalesce(F.date_sub("replaced_on", 7), F.lit(last)),
        F.expr("interval 7 days"),
    )
    filled_ratings = weekly_ratings.withColumn(
        "replaced_on", next_effective_date
    ).select(
        F.explode(snapshot_dates).alias("snapshot_date"),
        "team_id",
        "rating",
        F.col("load_date").alias("seen_at"),
    )
    snapshots = store.table("team_snapshots", partition_by=["snapshot_date"])
    with Scratch(spark) as scratch:
        ranked = with_rank(
            scratch.keep(filled_ratings),
            ["snapshot_date"],
            [-F.col("rating")],
            "rating_rank",
        )
        snapshots.replace_partitions(ranked)
    return (
        snapshots.read()
        .select(*ranked.columns)
        .filter(F.col("snapshot_date").between(first, last))
    )


def ratings_at_match_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged match to both teams' latest loaded ratings as of the match start time.

    Later ratings are excluded, so the result can be used for training without data leakage.
    """
    team_columns = ["radiant_team_id", "dire_team_id"]
    staged_matches = _read_dated_objects(
        spark, data_dir, PRO_MATCHES.feed, "match_id", "start_time", *team_columns
    )
    matches = latest_per_key(
        staged_matches.dropna(subset=["match_id"]), ["match_id"], "arrival"
    )
    match_teams = matches.unpivot(
        ["match_id", F.col("start_time").alias("epoch")],
        team_columns,
        "side",
        "team_id",
    )
    ratings = _read_ratings(spark, data_dir).withColumn(
        "epoch", epoch_seconds("load_date")
    )
    # Match start times have second precision, so only the latest rating per team and second is needed.
    ratings = latest_per_key(ratings, ["team_id", "epoch"], "arrival")
    match_ratings = as_of_join(match_teams, ratings, ["team_id"], "epoch", "rating")
    return match_ratings.groupBy("match_id", F.col("epoch").alias("start_epoch")).agg(
        *[
            F.max(F.when(F.col("side") == f"{side}_team_id", F.col(column))).alias(
                f"{side}_{column}"
            )
            for column in ("team_id", "rating")
            for side in ("radiant", "dire")
        ]
    )


def _read_dated_objects(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    *integer_fields: str,
    **typed_fields: str,
) -> DataFrame:
    """Read a feed's staged objects that have a load date, with their arrival order and the requested fields.

    ``integer_fields`` are read as bigint; ``typed_fields`` maps additional field names to their types.
    """
    packages = read_table(spark, data_dir, STAGING, spread=True).filter(
        F.isnotnull("load_date")
    )
    field_types = dict.fromkeys(integer_fields, "bigint") | typed_fields
    objects = extract_staged_fields(
        packages,
        [feed],
        [Field(name, name, value_type) for name, value_type in field_types.items()],
    )
    return objects.select("load_date", arrival_order().alias("arrival"), *field_types)


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_dated_objects(
        spark, data_dir, TEAMS.feed, "team_id", rating="number"
    ).dropna(subset=["team_id", "rating"])
