"""Request planning for extraction: full loads, resumed runs, and stale or missing data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.feeds import MATCH_ID, MATCHES, PRO_MATCHES
from feedmill.functions.times import DEFAULT_CLOCK, timestamp_ntz_literal
from feedmill.operators.keyed import null_safe_join, latest_per_key, sum_by_key
from feedmill.operators.ordered import with_row_index
from feedmill.operators.records import extract_staged_fields
from feedmill.operators.requests import REQUEST, feed_requests, fill_url, priority
from feedmill.sources.catalog import read_catalog
from feedmill.sources.service import RetryPolicy
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store, read_table


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every request of a full load, numbered from 0 in execution order.

    A fixed URL appears once, and a templated URL once per key in its id source table.
    """
    requests = feed_requests(
        spark,
        read_catalog(spark, data_dir),
        lambda name: read_table(spark, data_dir, name),
    )
    numbered, _ = with_row_index(
        requests, ["priority", "table_name", "request_id"], "request_number"
    )
    templated = F.isnotnull("request_id").alias("templated")
    return numbered.select(
        "table_name",
        "request_id",
        "request_number",
        "priority",
        "url",
        templated,
        "data_package_size",
    )


def resume_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """List the requests from an interrupted run that have not succeeded and still have retries left.

    Each row includes the next attempt number and the earliest retry time. The list is
    written to ``open_requests`` so that ``fetch_work_list`` resumes only those requests.
    """
    store = Store(spark, data_dir, out_dir)
    feeds = read_catalog(spark, data_dir)
    attempts = store.source("http_attempts").filter(
        F.col("table_name").isin(*[feed.name for feed in feeds])
    )
    requests = latest_per_key(
        attempts.drop("body").distinct(),
        REQUEST,
        "attempt_id",
        made=F.count("*"),
        succeeded=F.count_if(F.col("status_code") == 200),
    )
    retry_offset_ms = F.zeroifnull("elapsed_ms") + int(policy.wait_seconds * 1000)
    open_requests = store.table("open_requests")
    open_requests.replace(
        requests.filter(
            (F.col("succeeded") == 0) & (F.col("made") < policy.attempts)
        ).select(
            *REQUEST,
            "url",
            priority(feeds).alias("priority"),
            F.col("status_code").alias("last_status"),
            F.col("made").cast("int").alias("next_try"),
            F.timestamp_add("millisecond", retry_offset_ms, "requested_at").alias(
                "not_before"
            ),
        )
    )
    return open_requests.read()


def plan_stale_requests(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CLOCK, days: int = 7
) -> DataFrame:
    """List the full-load requests with no data staged in the ``days`` before ``now``, stalest first.

    The API quota does not cover a full fan-out, so requests are numbered from 0 to prioritize
    those never fetched, in catalog order, followed by those with the oldest data.
    """
    requests = feed_requests(
        spark,
        read_catalog(spark, data_dir),
        lambda name: read_table(spark, data_dir, name),
    )
    keys = ["table_name", "request_id"]
    staged = (
        read_table(spark, data_dir, STAGING)
        .groupBy(*keys)
        .agg(F.max("load_date").alias("last_staged"))
    )
    is_stale = F.isnull("last_staged") | (
        F.col("last_staged") < timestamp_ntz_literal(now - timedelta(days=days))
    )
    stale = null_safe_join(requests, staged, keys, "left").filter(is_stale)
    numbered, _ = with_row_index(
        stale, ["last_staged", "priority", *keys], "request_number"
    )
    return numbered.select(*keys, "request_number", "url", "last_staged")


def plan_missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loaded or staged matches that have no details in the warehouse or staging, with the URL to fetch.

    This is cheaper than a full fan-out. ``earlier_attempts`` counts the previous attempts
    that returned no details for the match.
    """
    urls = {feed.name: feed.url for feed in read_catalog(spark, data_dir)}
    if MATCHES.feed not in urls:
        raise ValueError(f"the catalog has no feed {MATCHES.feed!r}")
    packages = read_table(spark, data_dir, STAGING)
    attempts = read_table(spark, data_dir, "http_attempts")
    is_details_feed = F.col("table_name") == MATCHES.feed

    def flag_matches(df: DataFrame, id_column: str, flag_column: str) -> DataFrame:
        return df.select(
            F.col(id_column).alias("match_id"), F.lit(1).alias(flag_column)
        )

    summaries = extract_staged_fields(
        read_table(spark, data_dir, STAGING, spread=True),
        [PRO_MATCHES.feed],
        [MATCH_ID],
    )
    detail_attempts = (
        attempts.filter(is_details_feed).select("attempt_id", "request_id").distinct()
    )
    matches = sum_by_key(
        [
            flag_matches(
                read_table(spark, data_dir, PRO_MATCHES.table), "match_id", "loaded"
            ),
            flag_matches(summaries, "match_id", "staged"),
            flag_matches(
                read_table(spark, data_dir, MATCHES.table), "match_id", "details"
            ),
            flag_matches(packages.filter(is_details_feed), "request_id", "details"),
            flag_matches(detail_attempts, "request_id", "earlier_attempts"),
        ],
        "match_id",
        ["loaded", "staged", "details", "earlier_attempts"],
    )
    return matches.filter(
        "match_id is not null and loaded + staged > 0 and details = 0"
    ).select(
        "match_id",
        fill_url(F.lit(urls[MATCHES.feed]), F.col("match_id")).alias("url"),
        (F.col("loaded") > 0).alias("in_warehouse"),
        "earlier_attempts",
    )
