"""Incremental extraction by work list: fetch only incomplete, failed, missing or stale requests."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.feeds import MATCHES, PRO_MATCHES
from feedmill.functions.times import (
    DEFAULT_CLOCK,
    timestamp_ntz_literal,
    retention_start,
)
from feedmill.operators.keyed import latest_per_key, anti_join, stack
from feedmill.operators.requests import fill_url, package_size, priority
from feedmill.plans.extraction import WAVE_SIZE, daily_job_uid, extract
from feedmill.plans.refresh import STALE_DAYS
from feedmill.sources.catalog import read_catalog
from feedmill.sources.service import LiveService, RecordedService, RetryPolicy, Service
from feedmill.sources.tables import Store

WORK_LIST = "work_list"


def extract_work_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    now: datetime = DEFAULT_CLOCK,
    stale_before: date | None = None,
) -> DataFrame:
    """Write the URLs that need fetching to ``work_list``, fetch each once, and report the reason and outcome.

    Based on its latest request in the HTTP log, a URL is ``open`` if it has not succeeded but has retries
    left, ``failed`` if its retries are exhausted, or ``stale`` if it succeeded before ``stale_before``
    (30 days ago by default). Match details that were never requested are ``missing``. Without ``service``,
    responses are replayed from ``service_recording``. A same-day rerun fetches only URLs that were not ``ok``.
    """
    store = Store(spark, data_dir, out_dir)
    work_list = store.table(WORK_LIST)
    work_list.replace(
        _due_requests(store, stale_before or retention_start(now, STALE_DAYS))
    )
    wave_size = WAVE_SIZE if service else None
    service = service or RecordedService.of_recording(
        store.source("service_recording"), now
    )
    fetched_df = fetch_work_list(
        spark, data_dir, store.out_dir, service, WORK_LIST, now, wave_size
    )
    report_df = work_list.read().select("url", "reason").join(fetched_df, "url")
    return report_df.select(
        "url", "reason", "first_try", "attempts", "outcome", "n_records"
    )


def fetch_work_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service = LiveService(),
    table: str = "open_requests",
    now: datetime | None = None,
    wave_size: int | None = WAVE_SIZE,
) -> DataFrame:
    """Fetch only the requests in the stored work list ``table`` and report the outcome of each.

    A work list requires ``table_name``, ``request_id`` and ``url`` columns. Optional columns are ``job_uid``
    (defaults to the daily load job), ``next_try`` (the number of attempts already made, from which the
    attempt log resumes) and ``not_before`` (the earliest time to send the request).
    """
    store = Store(spark, data_dir, out_dir)
    feeds = read_catalog(spark, data_dir)
    if (work_list_df := store.current(table)) is None:
        raise FileNotFoundError(
            f"there is no work list {table!r} in {store.out_dir} or {data_dir}"
        )
    defaults = {"job_uid": F.lit(daily_job_uid(now)), "next_try": F.lit(0)}
    requests_df = work_list_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in work_list_df.columns
        }
    )
    settings = {
        "first_try": F.col("next_try"),
        "priority": priority(feeds),
        "data_package_size": package_size(feeds),
    }
    responses_df = extract(store, requests_df.withColumns(settings), service, wave_size)
    attempt_count = F.array_size("statuses").alias("attempts")
    return responses_df.select(
        "job_uid",
        "table_name",
        "request_id",
        "url",
        "first_try",
        attempt_count,
        "outcome",
        "n_records",
    )


def _due_requests(store: Store, stale_before: date) -> DataFrame:
    url_templates = {
        feed.name: feed.url for feed in read_catalog(store.spark, store.data_dir)
    }
    attempts_df = store.source("http_attempts").filter(
        F.col("table_name").isin(*url_templates)
    )
    requests_df = latest_per_key(
        attempts_df.drop("body", "elapsed_ms").distinct(),
        ["url", "job_uid"],
        "attempt_id",
        made=F.count("*").cast("int"),
        answered=F.count_if(F.col("status_code") == 200) > 0,
        last_asked=F.max("requested_at"),
    )
    is_open = ~F.col("answered") & (F.col("made") < RetryPolicy.attempts)
    is_stale = F.col("last_asked") < timestamp_ntz_literal(stale_before)
    classified_df = latest_per_key(requests_df, ["url"], "attempt_id").select(
        "table_name",
        "request_id",
        "url",
        F.when(is_open, "open")
        .when(~F.col("answered"), "failed")
        .when(is_stale, "stale")
        .alias("reason"),
        F.when(is_open, F.col("made")).otherwise(0).alias("next_try"),
    )
    due_dfs = [classified_df.filter(F.isnotnull("reason"))]
    if MATCHES.feed in url_templates:
        missing_details_df = anti_join(
            store.source(PRO_MATCHES.table), store.source(MATCHES.table), ["match_id"]
        ).select(
            F.lit(MATCHES.feed).alias("table_name"),
            F.col("match_id").alias("request_id"),
            fill_url(F.lit(url_templates[MATCHES.feed]), F.col("match_id")).alias(
                "url"
            ),
            F.lit("missing").alias("reason"),
            F.lit(0).alias("next_try"),
        )
        due_dfs.append(anti_join(missing_details_df, classified_df, ["url"]))
    return stack(due_dfs)
