"""Gold lead analytics over the course of a match. The game minute is the index into the lead array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.analytics.games import explode_minutes, read_leads, read_results

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def lead_win_rates(spark: SparkSession, data_dir: str, band: int = 1000) -> DataFrame:
    """Compute radiant's win rate by game minute and gold lead, in buckets of width ``band``."""
    matches = read_leads(spark, data_dir).join(
        read_results(spark, data_dir), "match_id"
    )
    bucket_start = F.col("gold") - F.pmod("gold", F.lit(band))
    return (
        explode_minutes(matches, "radiant_win")
        .groupBy("game_minute", bucket_start.alias("lead_from"))
        .agg(
            F.count("*").alias("matches"),
            F.avg(F.col("radiant_win").cast("int")).alias("radiant_win_rate"),
            F.avg("xp").alias("avg_xp_lead"),
        )
    )


def match_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's lead changes, the winner's maximum deficit and the minute their lead became permanent.

    Identifies comebacks and one-sided matches. All metrics are computed per row with array functions.
    """
    matches = read_leads(spark, data_dir).join(
        read_results(spark, data_dir), "match_id"
    )
    winner_leads = matches.filter(F.exists("radiant_gold_adv", F.isnotnull)).selectExpr(
        "match_id",
        "transform(radiant_gold_adv, gold -> if(radiant_win, gold, -gold)) as leads",
    )
    lead_stats = winner_leads.selectExpr(
        "*",
        "transform(filter(leads, lead -> lead != 0), lead -> lead > 0) as ahead",
        "least(array_min(leads), 0) as lowest",
        "array_max(transform(leads, (lead, minute) -> if(lead <= 0, minute, -1))) as last_not_ahead",
    )
    ahead = F.col("ahead")
    lead_changes = F.filter(
        ahead, lambda is_ahead, index: is_ahead != F.get(ahead, index - 1)
    )
    final_lead_minutes = F.transform(
        "leads",
        lambda lead, minute: F.when(
            (lead > 0) & (minute > F.col("last_not_ahead")), minute
        ),
    )
    return lead_stats.select(
        "match_id",
        F.array_size(lead_changes).alias("lead_changes"),
        (-F.col("lowest")).alias("max_deficit"),
        F.expr("if(lowest < 0, int(array_position(leads, lowest) - 1), null)").alias(
            "deficit_minute"
        ),
        F.when(
            F.col("last_not_ahead") < F.array_size("leads") - 1,
            F.array_min(final_lead_minutes),
        ).alias("decided_minute"),
    )


def approx_lead_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of radiant's gold lead per patch and minute."""
    minute_leads = read_leads(spark, data_dir).select(
        "patch", F.posexplode("radiant_gold_adv").alias("game_minute", "gold")
    )
    summary = (
        minute_leads.filter(F.isnotnull("gold"))
        .groupBy("patch", "game_minute")
        .agg(
            F.count("*").alias("matches"),
            F.percentile_approx("gold", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = [
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(["p10", "p50", "p90"])
    ]
    return summary.select("patch", "game_minute", "matches", *quantile_cols)
