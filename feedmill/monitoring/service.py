"""Service health reports based on the HTTP call log and envelope logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions.columns import fingerprint
from feedmill.functions.times import truncate
from feedmill.operators.envelopes import ATTEMPT_KEY_PREFIX, parse_envelopes
from feedmill.operators.keyed import null_safe_join
from feedmill.operators.ordered import OrderedGroups, with_row_index
from feedmill.sources.tables import read_table

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def read_distinct_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``attempt_id`` and the given columns from the call log, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "http_attempts")
        .select("attempt_id", *columns)
        .distinct()
    )


def retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extract log entries per feed, attempt number and message, and how many eventually returned data.

    Shows whether retries are effective. Entries whose key does not match ``Try: N`` have a null attempt number.
    """
    envelopes = parse_envelopes(
        read_table(spark, data_dir, "extract_envelopes", spread=True)
    ).filter("stage = 'extract'")
    logs = js.at(F.col("document"), "$.logs")
    entries = envelopes.select(
        "line_id",
        "received_at",
        "table_name",
        F.isnotnull("n_records").alias("has_data"),
        F.explode(F.coalesce(js.members(logs), F.create_map(F.lit(""), logs))).alias(
            "key", "message"
        ),
    )
    messages = (
        entries.withColumn("message", js.string(F.col("message")))
        .dropna(subset=["message"])
        .distinct()
    )
    try_number = F.regexp_extract(
        "key", rf"\A{ATTEMPT_KEY_PREFIX}([0-9]{{1,9}})\z", 1
    ).try_cast("int")
    return messages.groupBy(
        "table_name", try_number.alias("try_number"), "message"
    ).agg(
        F.count("*").alias("entries"),
        F.count_if("has_data").alias("with_data"),
        F.max("received_at").alias("last_seen"),
    )


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service outages and count the affected calls and jobs.

    A call counts as down if it failed to connect or returned status 500 or above. An outage is a
    run of consecutive clock hours, each with more than half of its calls down.
    """
    calls = read_distinct_calls(
        spark, data_dir, "job_uid", "requested_at", "status_code"
    )
    is_down = F.isnull("status_code") | (F.col("status_code") >= 500)
    hourly_job_counts = calls.groupBy(
        truncate("requested_at", "hour").alias("hour"),
        F.when(is_down, F.col("job_uid")).alias("job_hit"),
    ).agg(F.count("*").alias("attempts"), F.count_if(is_down).alias("down"))
    outage_hours = (
        hourly_job_counts.groupBy("hour")
        .agg((2 * F.sum("down") > F.sum("attempts")).alias("bad"))
        .filter("bad")
    )
    # Gaps and islands: the hour minus its row index is constant across consecutive outage hours.
    indexed_hours, _ = with_row_index(outage_hours.select("hour"), ["hour"], "position")
    outages = indexed_hours.select(
        "hour", F.timestamp_add("hour", -F.col("position"), "hour").alias("outage")
    )
    return (
        null_safe_join(hourly_job_counts, outages, ["hour"])
        .groupBy("outage")
        .agg(
            F.min("hour").alias("outage_start"),
            (F.max("hour") + F.expr("interval 1 hour")).alias("outage_end"),
            F.sum("attempts").alias("attempts"),
            F.sum("down").alias("down_attempts"),
            F.count_distinct("job_hit").alias("jobs_hit"),
        )
        .drop("outage")
    )


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's peak call count in a sliding 60-second window, the peak time and its HTTP 429 count.

    Each call emits a +1 event at request time and a -1 event a minute later. The rate is the
    running total of those events, which avoids a self-join regardless of call density.
    """
    calls = read_distinct_calls(
        spark, data_dir, "job_uid", "requested_at", "status_code"
    )
    events = calls.selectExpr(
        "job_uid",
        "status_code",
        "stack(2, requested_at, 1, requested_at + interval 60 seconds, -1) as (time, change)",
    )
    rate_deltas = events.groupBy("job_uid", "time").agg(
        F.sum("change").alias("change"),
        F.count_if(F.expr("change > 0")).alias("made"),
        F.count_if(F.expr("change > 0 and status_code = 429")).alias("throttled"),
    )
    rates = (
        OrderedGroups.of(rate_deltas, ["job_uid"], ["time"])
        .look_back(totals={"before": F.col("change")})
        .rows
    )
    rate = F.col("before") + F.col("change")
    return (
        rates.filter("made > 0")
        .groupBy("job_uid")
        .agg(
            F.sum("made").alias("attempts"),
            F.sum("throttled").alias("throttled"),
            F.max(rate).alias("peak_per_minute"),
            F.min_by("time", F.struct(-rate, "time")).alias("peak_at"),
        )
    )


def unchanged_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetches whose body is identical to the previous fetch of the same URL, so loads can skip them.

    ``same_since`` is when the body last changed. Bodies are compared by their SHA-256 digest
    and are never shuffled.
    """
    successful_calls = read_table(spark, data_dir, "http_attempts").filter(
        "status_code = 200 and body is not null"
    )
    fetches = successful_calls.select(
        "attempt_id", "url", "requested_at", fingerprint("body").alias("digest")
    ).distinct()
    runs = OrderedGroups.of(fetches, ["url"], ["requested_at", "attempt_id"]).runs(
        watched=F.struct("attempt_id", "digest"),
        breaks=F.col("digest") != F.col("previous.value.digest"),
        label=F.col("requested_at"),
    )
    return runs.select(
        "attempt_id",
        "url",
        F.col("previous.value.attempt_id").alias("previous_attempt_id"),
        (~F.col("starts_run")).alias("unchanged"),
        F.col("run").alias("same_since"),
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per feed, plus an overall row with a null ``table_name``."""
    latencies = read_distinct_calls(spark, data_dir, "table_name", "elapsed_ms").filter(
        F.isnotnull("elapsed_ms")
    )
    summary = latencies.rollup("table_name").agg(
        F.count("*").alias("attempts"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = [
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(["p50", "p95", "p99"])
    ]
    return summary.select("table_name", "attempts", *quantile_cols)
