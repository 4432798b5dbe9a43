"""Streaming jobs that monitor service health and response completeness during a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import truncate
from feedmill.operators.keyed import semi_join, prune_by_range
from feedmill.operators.packaging import RESPONSE_KEY
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store
from feedmill.streaming.runner import (
    deduplicate_stream,
    upsert_stream_aggregate,
    run_stream,
)
from feedmill.streaming.source import IngestOptions, StreamSource

FEED_HOUR_KEY = ["table_name", "hour_start"]
COMPLETION_KEY = [*RESPONSE_KEY, "packages_total"]

COMPLETION_SCHEMA = (
    "job_id bigint, table_name string, request_id bigint, packages_total bigint, packages_seen bigint, "
    "complete boolean, first_missing bigint, completed_at timestamp_ntz"
)


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Maintain ``request_health``: attempt counts by outcome and maximum latency per feed and clock hour.

    Duplicate attempts count once, and late-arriving attempts count toward their event-time hour.
    """
    source = StreamSource(
        Store(spark, data_dir, out_dir), "request_health", "http_attempts", intake
    )
    return upsert_stream_aggregate(source, _compute_hourly_health, FEED_HOUR_KEY)


def stream_response_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Maintain ``response_completion``: whether all packages of a response are staged and ready to load.

    Incomplete responses report their first missing package, and complete ones their completion time.
    Received package numbers are stored as rows of ``packages_seen``, so response size is not limited.
    """
    store = Store(spark, data_dir, out_dir)
    seen_table = store.table("packages_seen")
    completion_table = store.table("response_completion", schema=COMPLETION_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        earliest_df = batch_df.groupBy(*COMPLETION_KEY, "package_number").agg(
            F.min("load_date").alias("load_date")
        )
        new_packages_df = seen_table.remember(earliest_df, label, searched_by="job_id")
        affected_keys_df = new_packages_df.select(*COMPLETION_KEY).distinct()
        affected_packages_df = semi_join(
            prune_by_range(seen_table.read(), new_packages_df, "job_id"),
            affected_keys_df,
            COMPLETION_KEY,
        )
        completion_table.put(
            _compute_completion(affected_packages_df),
            COMPLETION_KEY,
            label,
            affected_keys_df,
        )

    def filter_valid_packages(packages_df: DataFrame) -> DataFrame:
        valid_df = packages_df.filter(
            "job_id is not null and package_number >= 0 and package_number < packages_total"
        )
        return valid_df.select(*COMPLETION_KEY, "package_number", "load_date")

    run_stream(
        StreamSource(store, "completion", STAGING, intake),
        process_batch,
        filter_valid_packages,
    )
    return completion_table.read()


def _compute_hourly_health(attempts: DataFrame) -> DataFrame:
    hourly_attempts_df = attempts.select(
        "attempt_id",
        "table_name",
        truncate("requested_at", "hour").alias("hour_start"),
        "status_code",
        "elapsed_ms",
    )
    status = F.col("status_code")
    return (
        deduplicate_stream(hourly_attempts_df, "attempt_id")
        .groupBy(*FEED_HOUR_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == 200).alias("succeeded"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(status.isNull()).alias("unanswered"),
            F.count_if(~status.isin(200, 429)).alias("other_failures"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )


def _compute_completion(packages_df: DataFrame) -> DataFrame:
    # Emit each package number and its successor as candidates. The smallest unseen candidate is the first gap.
    candidates_df = packages_df.selectExpr(
        *COMPLETION_KEY,
        "stack(2, package_number, true, load_date, package_number + 1, false, null) as (number, seen, time)",
    )
    package_status_df = candidates_df.groupBy(*COMPLETION_KEY, "number").agg(
        F.bool_or("seen").alias("seen"), F.min("time").alias("time")
    )
    is_complete = F.count_if("seen") == F.col("packages_total")
    first_gap = F.when(F.min("number") > 0, 0).otherwise(
        F.min(F.when(~F.col("seen"), F.col("number")))
    )
    return package_status_df.groupBy(*COMPLETION_KEY).agg(
        F.count_if("seen").alias("packages_seen"),
        is_complete.alias("complete"),
        F.when(~is_complete, first_gap).alias("first_missing"),
        F.when(F.count("time") == F.col("packages_total"), F.max("time")).alias(
            "completed_at"
        ),
    )
