"""Match-level analytics: a denormalized match table and rollups with subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.analytics.games import DIRE, RADIANT
from feedmill.functions.columns import integer_divide
from feedmill.operators.keyed import null_safe_join
from feedmill.operators.ordered import OrderedGroups
from feedmill.sources.folders import materialize
from feedmill.sources.tables import Store, read_table

# Rollup dimensions and the bit each sets in ``rolled_up`` when excluded from a grouping set.
DIMENSIONS = {"tier": 4, "patch": 2, "region": 1}


def match_star(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Join matches with their league, teams, details and hero names into one denormalized table.

    Dimensions are left-joined, so unmatched keys yield nulls and no match is dropped. The table is
    stored as ``match_star``, partitioned by month. If ``months`` is given, e.g. ``["2023-05"]``, only
    those partitions are rebuilt and overwritten.
    """
    store = Store(spark, data_dir, out_dir)
    matches = store.source("pro_matches_fact").withColumn(
        "start_month", F.date_format("start_time", "yyyy-MM")
    )
    if months is not None:
        matches = matches.filter(F.col("start_month").isin(list(months)))
    teams = store.source("teams_dict")
    denormalized = (
        matches.join(
            _with_hero_names(store.source("matches_dim"), store.source("heroes_dict")),
            "match_id",
            "left",
        )
        .join(
            store.source("leagues_dict").withColumnRenamed("name", "league_name"),
            "league_id",
            "left",
        )
        .join(
            teams.selectExpr("team_id as radiant_team_id", "name as radiant_name"),
            "radiant_team_id",
            "left",
        )
        .join(
            teams.selectExpr("team_id as dire_team_id", "name as dire_name"),
            "dire_team_id",
            "left",
        )
    )
    summary_cols = [
        "match_id",
        "start_month",
        "radiant_win",
        "duration",
        "league_name",
        "tier",
        "radiant_name",
        "dire_name",
    ]
    detail_cols = ["patch", "first_blood_time", "radiant_heroes", "dire_heroes"]
    star_table = store.table("match_star", partition_by=["start_month"])
    star_table.replace_partitions(denormalized.select(*summary_cols, *detail_cols))
    return star_table.read().select(*summary_cols, *detail_cols)


def match_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches by league tier, patch and region, with all subtotals and an exact median duration.

    ``rolled_up`` is a grouping id bitmask of the excluded dimensions (tier = 4, patch = 2, region = 1).
    It distinguishes subtotal rows from groups whose dimension value is null.
    """
    details = read_table(spark, data_dir, "matches_dim").select(
        "match_id", "patch", "region"
    )
    matches = materialize(
        read_table(spark, data_dir, "pro_matches_fact")
        .join(details, "match_id", "left")
        .join(read_table(spark, data_dir, "leagues_dict"), "league_id", "left")
        .select(*DIMENSIONS, "league_id", "radiant_win", "duration")
    )
    group_cols = ["rolled_up", *DIMENSIONS]
    partial_aggs = {
        "matches": F.count("*"),
        "results": F.count("radiant_win"),
        "radiant_wins": F.count_if("radiant_win"),
        "timed": F.count("duration"),
        "seconds": F.sum(F.col("duration").cast("double")),
    }
    per_league = matches.groupBy(*DIMENSIONS, "league_id").agg(
        *[expr.alias(name) for name, expr in partial_aggs.items()]
    )
    totals = (
        _expand_grouping_sets(per_league)
        .groupBy(*group_cols)
        .agg(
            F.count_distinct("league_id").alias("leagues"),
            *[F.sum(name).alias(name) for name in partial_aggs],
        )
    )

    # Derive the median from cumulative counts per distinct duration, so no task holds all of a group's values.
    duration_counts = (
        matches.filter(F.isnotnull("duration")).groupBy(*DIMENSIONS, "duration").count()
    )
    histogram = (
        _expand_grouping_sets(duration_counts)
        .groupBy(*group_cols, "duration")
        .agg(F.sum("count").alias("count"))
    )
    cumulative_counts = (
        OrderedGroups.of(histogram, group_cols, ["duration"])
        .look_back(totals={"shorter": F.col("count")})
        .rows
    )
    is_median_bin = (F.col("shorter") <= integer_divide(F.col("timed"), 2)) & (
        F.col("shorter") + F.col("count") > integer_divide(F.col("timed") - 1, 2)
    )
    median_bins = null_safe_join(cumulative_counts, totals, group_cols).filter(
        is_median_bin
    )
    medians = median_bins.groupBy(*group_cols).agg(
        F.avg("duration").alias("median_duration")
    )
    return null_safe_join(totals, medians, group_cols, "left").select(
        *group_cols,
        "matches",
        "leagues",
        F.try_divide("radiant_wins", "results").alias("radiant_win_rate"),
        F.try_divide("seconds", "timed").alias("avg_duration"),
        "median_duration",
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate pre-aggregated rows once per grouping set, setting excluded dimensions to null."""
    expanded = df.withColumn(
        "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(sum(DIMENSIONS.values()))))
    )
    masked_dims = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in DIMENSIONS.items()
    }
    return expanded.withColumns(masked_dims)


def _with_hero_names(details: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return match details with each side's picks resolved to hero names, in draft order."""
    picks = F.posexplode_outer(
        F.filter("picks_bans", lambda entry: entry["is_pick"])
    ).alias("pos", "pick")
    with_draft_flag = details.withColumn("drafted", F.isnotnull("picks_bans"))
    exploded_picks = with_draft_flag.select(
        "match_id", "patch", "first_blood_time", "drafted", picks
    )
    named_picks = exploded_picks.join(
        heroes, F.col("pick.hero_id") == heroes.hero_id, "left"
    )

    def collect_hero_names(team: int) -> Column:
        team_pick = F.when(
            F.col("pick.team") == team, F.struct("pos", "localized_name")
        )
        return F.when(
            F.bool_or("drafted"),
            F.sort_array(F.collect_list(team_pick))["localized_name"],
        )

    return named_picks.groupBy("match_id").agg(
        F.max("patch").alias("patch"),
        F.max("first_blood_time").alias("first_blood_time"),
        collect_hero_names(RADIANT).alias("radiant_heroes"),
        collect_hero_names(DIRE).alias("dire_heroes"),
    )
