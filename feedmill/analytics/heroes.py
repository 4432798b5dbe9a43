"""Hero draft analytics: contest rates, synergies, counters and frequent lineups.

Hero combinations are generated only within each match's lineups and pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.analytics.games import (
    DIRE,
    RADIANT,
    picked_heroes,
    read_lineups,
    read_results,
)
from feedmill.operators.keyed import stack
from feedmill.operators.ordered import with_row_index
from feedmill.sources.folders import Scratch, materialize
from feedmill.sources.tables import read_table


def hero_draft_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute picks, bans, win rate and contest rate per hero and patch.

    ``contest_change`` is the change in contest rate since the previous patch. A hero that appears
    more than once in a draft is counted once.
    """
    drafts = read_table(spark, data_dir, "matches_dim").filter(
        "patch is not null and size(picks_bans) > 0"
    )

    def filter_hero_ids(condition: str) -> Column:
        return F.array_distinct(
            F.array_compact(F.expr(f"filter(picks_bans, entry -> {condition}).hero_id"))
        )

    draft_results = drafts.select(
        "match_id",
        "patch",
        filter_hero_ids("entry.is_pick").alias("picked"),
        filter_hero_ids("not entry.is_pick").alias("banned"),
        picked_heroes(RADIANT).alias("radiant"),
        picked_heroes(DIRE).alias("dire"),
    ).join(read_results(spark, data_dir), "match_id", "left")
    heroes_by_metric = {
        "picks": F.col("picked"),
        "bans": F.col("banned"),
        "contested": F.array_union("picked", "banned"),
        "wins": F.expr(
            "case radiant_win when true then radiant when false then dire end"
        ),
        "losses": F.expr(
            "case radiant_win when true then dire when false then radiant end"
        ),
    }
    counts = (
        draft_results.select(
            "patch",
            F.posexplode(F.array(*heroes_by_metric.values())).alias("role", "heroes"),
        )
        .select("patch", "role", F.explode("heroes").alias("hero_id"))
        .groupBy("patch", "hero_id")
        .agg(
            *[
                F.count_if(F.col("role") == index).alias(name)
                for index, name in enumerate(heroes_by_metric)
            ]
        )
    )
    patches, _ = with_row_index(
        drafts.groupBy("patch").agg(F.count("*").alias("drafts")), ["patch"], "number"
    )
    rates = counts.join(patches, "patch").withColumn(
        "contest_rate", F.col("contested") / F.col("drafts")
    )

    # Window partitions are small: each hero has at most one row per patch.
    prev_row = F.lag(F.struct("number", "contest_rate")).over(
        Window.partitionBy("hero_id").orderBy("number")
    )
    prev_rate = F.when(
        prev_row["number"] == F.col("number") - 1, prev_row["contest_rate"]
    ).otherwise(0.0)
    return rates.select(
        "patch",
        "hero_id",
        "picks",
        "bans",
        "contest_rate",
        F.try_divide("wins", F.col("wins") + F.col("losses")).alias("win_rate"),
        F.when(F.col("number") > 0, F.col("contest_rate") - prev_rate).alias(
            "contest_change"
        ),
    )


def hero_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and wins for each hero pair picked together, with each hero's individual win rate.

    ``pick_lift`` is above 1 for a pair that is picked together more often than expected by chance.
    """
    matches = read_lineups(spark, data_dir).join(
        read_results(spark, data_dir), "match_id"
    )
    sides = matches.selectExpr(
        "stack(2, radiant, radiant_win, dire, not radiant_win) as (heroes, won)"
    )
    lineups = materialize(sides.filter("size(heroes) > 0"))
    agg_exprs = [F.count("*").alias("games"), F.count_if("won").alias("wins")]

    picks = lineups.select(
        "heroes", "won", F.posexplode("heroes").alias("pos", "hero_low")
    )
    teammates = F.explode(
        F.slice("heroes", F.col("pos") + 2, F.array_size("heroes"))
    ).alias("hero_high")
    pair_stats = (
        picks.select("hero_low", "won", teammates)
        .groupBy("hero_low", "hero_high")
        .agg(*agg_exprs)
    )
    hero_stats = picks.groupBy("hero_low").agg(*agg_exprs)
    for side in ("low", "high"):
        pair_stats = pair_stats.join(
            hero_stats.toDF(f"hero_{side}", f"{side}_games", f"{side}_wins"),
            f"hero_{side}",
        )
    total_lineups = lineups.agg(F.count("*")).scalar()
    return pair_stats.select(
        "hero_low",
        "hero_high",
        "games",
        "wins",
        (F.col("low_wins") / F.col("low_games")).alias("low_win_rate"),
        (F.col("high_wins") / F.col("high_games")).alias("high_win_rate"),
        (
            F.col("games") / F.col("low_games") * total_lineups / F.col("high_games")
        ).alias("pick_lift"),
    )


def hero_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hero matchups from warehouse drafts and rank each hero's opponents, strongest counter first.

    The win rate uses Laplace smoothing (one extra win and loss) so a single game does not dominate the ranking.
    """
    matches = read_lineups(spark, data_dir).join(
        read_results(spark, data_dir), "match_id"
    )
    pair_stats = (
        matches.select(
            "radiant_win", "dire", F.explode("radiant").alias("radiant_hero")
        )
        .select("radiant_win", "radiant_hero", F.explode("dire").alias("dire_hero"))
        .filter("radiant_hero != dire_hero")
        .groupBy("radiant_hero", "dire_hero")
        .agg(
            F.count("*").alias("games"), F.count_if("radiant_win").alias("radiant_wins")
        )
    )
    directed_pairs = pair_stats.selectExpr(
        "games",
        "stack(2, radiant_hero, dire_hero, radiant_wins, dire_hero, radiant_hero, games - radiant_wins)"
        " as (subject_hero_id, hero_id, wins)",
    )
    matchups = directed_pairs.groupBy("subject_hero_id", "hero_id").agg(
        F.sum("games").alias("games_played"),
        F.sum("wins").alias("wins"),
        ((F.sum("wins") + 1) / (F.sum("games") + 2)).alias("smoothed_win_rate"),
    )
    # Window partitions are small: each subject hero has one row per opposing hero.
    rank_window = Window.partitionBy("subject_hero_id").orderBy(
        "smoothed_win_rate", "hero_id"
    )
    return matchups.withColumn("counter_rank", F.row_number().over(rank_window))


def frequent_lineups(
    spark: SparkSession,
    data_dir: str,
    min_lineups: int = 3,
    one_in: int = 1000,
    max_size: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of two to ``max_size`` heroes from team lineups.

    An itemset is frequent if it appears in at least ``min_lineups`` lineups and has a support of at
    least ``1 / one_in``. As in Apriori, each pass extends only frequent itemsets by one hero, so the
    cost scales with the output size.
    """
    sides = read_lineups(spark, data_dir).select(
        F.explode(F.array("radiant", "dire")).alias("rest")
    )
    with Scratch(spark) as scratch:
        # Each row holds an itemset prefix, its lineup count and the higher hero ids that can extend it.
        lineups = (
            sides.filter("size(rest) > 0")
            .groupBy("rest")
            .agg(F.count("*").alias("lineups"))
        )
        prefixes = scratch.keep(
            lineups.withColumn("hero_ids", F.array().cast("array<bigint>"))
        )
        total_lineups = prefixes.agg(F.zeroifnull(F.sum("lineups"))).first()[0]
        min_support_count = max(min_lineups, -(-total_lineups // one_in))

        levels = []
        for _ in range(max_size):
            candidates = prefixes.select(
                "*", F.posexplode("rest").alias("pos", "hero_id")
            ).select(
                F.array_append("hero_ids", F.col("hero_id")).alias("hero_ids"),
                F.slice("rest", F.col("pos") + 2, F.array_size("rest")).alias("rest"),
                "lineups",
            )
            support_counts = candidates.groupBy("hero_ids").agg(
                F.sum("lineups").alias("lineups")
            )
            levels.append(
                materialize(
                    support_counts.filter(F.col("lineups") >= min_support_count)
                )
            )
            if levels[-1].isEmpty():
                break
            prefixes = candidates.filter("size(rest) > 0").join(
                levels[-1], "hero_ids", "left_semi"
            )

    itemsets = stack(levels).select(
        "hero_ids", F.array_size("hero_ids").alias("set_size"), "lineups"
    )
    return itemsets.filter("set_size >= 2").withColumn(
        "support", F.try_divide("lineups", F.lit(total_lineups))
    )
