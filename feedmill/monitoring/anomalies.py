"""Detect anomalies in staged loads before they reach the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.mappings import Mapping
from feedmill.operators.keyed import stack
from feedmill.operators.packaging import package_length
from feedmill.operators.records import mapped_records, null_flags
from feedmill.sources.catalog import read_mappings
from feedmill.sources.folders import materialize
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Lower bounds on the standard deviation of log volume and of arcsine-transformed proportions.
# Without them, a very stable feed or a very large load would be flagged for negligible deviations.
MIN_VOLUME_SPREAD = 0.25
MIN_SHARE_SPREAD = 0.03


def detect_load_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 3.5,
) -> DataFrame:
    """Compare each staged load with its feed's baseline volume, null rate and rejection rate.

    Returns one row per job and feed, with a z-score for each of the three metrics.
    ``reasons`` lists the scores that exceed ``threshold``: low or high volume, a high null rate or
    a high rejection rate. It also flags loads with ``no_records`` or ``unreadable_packages``.
    Baselines are computed from the staging data itself and stored in ``load_baselines``.
    """
    store = Store(spark, data_dir, out_dir)
    load_metrics = materialize(
        compute_load_metrics(
            store.source(STAGING, spread=True), read_mappings(spark, data_dir)
        )
    )
    baselines = store.table("load_baselines")
    baselines.replace(compute_baselines(load_metrics))

    # Safe to broadcast: there is only one baseline row per feed in the catalog.
    scored = load_metrics.join(
        F.broadcast(baselines.read()), "table_name", "left"
    ).withColumns(
        {
            "volume_score": (F.log1p("records") - F.log1p("usual_records"))
            / F.col("volume_spread"),
            "null_score": _proportion_anomaly_score("null_share", "usual_null_share"),
            "rejection_score": _proportion_anomaly_score(
                "rejection_rate", "usual_rejection_rate"
            ),
        }
    )
    anomaly_scores = {
        "low_volume": -F.col("volume_score"),
        "high_volume": F.col("volume_score"),
        "many_nulls": F.col("null_score"),
        "many_rejections": F.col("rejection_score"),
    }
    checks = {
        "no_records": F.col("records") == 0,
        "unreadable_packages": F.col("unreadable_packages") > 0,
    }
    checks |= {name: score > threshold for name, score in anomaly_scores.items()}
    reasons = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    jobs = store.source("load_jobs").toDF("job_id", "job_uid", "started_at")
    return scored.join(jobs, "job_id", "left").select(
        *[
            "job_id",
            "table_name",
            "job_uid",
            "started_at",
            "packages",
            "unreadable_packages",
        ],
        *["records", "usual_records", "volume_score"],
        *["null_share", "usual_null_share", "null_score"],
        *["rejection_rate", "usual_rejection_rate", "rejection_score"],
        reasons.alias("reasons"),
        (F.array_size(reasons) > 0).alias("is_anomaly"),
    )


def compute_load_metrics(packages: DataFrame, mappings: list[Mapping]) -> DataFrame:
    """Compute package and record counts, null rate and rejection rate for each job and feed in staging."""
    null_mask = null_flags(mappings)
    records = mapped_records(packages, mappings).select(
        "job_id",
        "table_name",
        "pos",
        "reason",
        (
            F.array_size(F.array_remove(null_mask, False)) / F.array_size(null_mask)
        ).alias("nulls"),
    )
    mapped_packages = packages.filter(
        F.col("table_name").isin([mapping.feed for mapping in mappings])
    )
    package_flags = mapped_packages.select(
        "job_id",
        "table_name",
        F.isnull(package_length(F.col("package"))).alias("unreadable"),
    )
    return (
        stack([package_flags, records])
        .groupBy("job_id", "table_name")
        .agg(
            F.count("unreadable").alias("packages"),
            F.count_if("unreadable").alias("unreadable_packages"),
            F.count("pos").alias("records"),
            F.avg("nulls").alias("null_share"),
            F.try_divide(F.count("reason"), F.count("pos")).alias("rejection_rate"),
        )
    )


def compute_baselines(load_metrics: DataFrame) -> DataFrame:
    """Compute baseline metrics per feed. Non-empty loads are weighted equally, so a large one cannot dominate."""
    quartiles = F.percentile_approx("records", [0.25, 0.5, 0.75])
    robust_stddev = (F.log1p(quartiles[2]) - F.log1p(quartiles[0])) / NORMAL_IQR
    return (
        load_metrics.filter("records > 0")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("loads"),
            quartiles[1].alias("usual_records"),
            F.greatest(robust_stddev, F.lit(MIN_VOLUME_SPREAD)).alias("volume_spread"),
            F.avg("null_share").alias("usual_null_share"),
            F.avg("rejection_rate").alias("usual_rejection_rate"),
        )
    )


def _proportion_anomaly_score(proportion_col: str, baseline_col: str) -> Column:
    """Return a proportion's z-score on the arcsine scale, where sampling variance depends only on record count."""
    difference = F.asin(F.sqrt(proportion_col)) - F.asin(F.sqrt(baseline_col))
    return difference / F.sqrt(
        0.25 / F.greatest("records", F.lit(1)) + MIN_SHARE_SPREAD**2
    )
