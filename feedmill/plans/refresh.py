"""End-to-end refresh in one call: register, extract, package, stage, map and upsert.

Each stage writes its output atomically and skips data that is already stored. After an
interruption, repeating the call with the same output folder completes the run without duplicates.
Later runs parse and load only new data, and never restage purged packages.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import DEFAULT_CLOCK, timestamp_ntz_literal, utc_now
from feedmill.mappings import Feed
from feedmill.operators.keyed import (
    semi_join,
    literal_df,
    prune_by_range,
    anti_join,
    stack,
    sum_by_key,
)
from feedmill.operators.packaging import package_count, split_into_packages
from feedmill.operators.records import row_key
from feedmill.operators.requests import (
    REQUEST,
    feed_requests,
    response_records,
    was_answered,
)
from feedmill.plans.extraction import (
    RESPONSES,
    WAVE_SIZE,
    daily_job_uid,
    fetch,
    hand_on,
    logged_requests,
)
from feedmill.plans.jobs import logged_loads, register, register_one, with_job_id
from feedmill.plans.loading import load, map_once, exclude_withdrawn_jobs
from feedmill.session import run_concurrently
from feedmill.sources.catalog import read_catalog
from feedmill.sources.folders import Scratch
from feedmill.sources.progress import ProgressTracker
from feedmill.sources.service import LiveService, RecordedService, Service
from feedmill.sources.staging import RETENTION_DAYS, STAGING
from feedmill.sources.tables import Store, read_table

# Loaded record counts per job, feed and key, so later reports do not need the records themselves.
REFRESHED_KEYS = "refreshed_keys"
STALE_DAYS = 30
REPORT_METRICS = [
    "requests",
    "answered",
    "packages",
    "records",
    "rejected",
    "keys_loaded",
    "table_rows",
]


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_CLOCK,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Replay every logged request, load the responses into the warehouse and report metrics per feed.

    The catalog defines which feeds are loaded and how. When several responses contain the same key,
    the last one logged wins. Failed requests and rejected records are kept out of the load, and
    staged packages more than ``days`` older than ``now`` are purged.
    """
    store = Store(spark, data_dir, out_dir)
    feeds = read_catalog(spark, data_dir)
    attempts = store.source("http_attempts")
    jobs, responses = run_concurrently(
        spark,
        [
            lambda: register(store, logged_loads(attempts)),
            lambda: fetch(
                store,
                logged_requests(attempts, feeds),
                RecordedService(attempts, REQUEST),
            ),
        ],
    )
    responses = with_job_id(responses, jobs)
    _stage_and_load(store, feeds, responses, now)
    store.purge(now, days)
    return _build_report(store, feeds, responses)


def refresh_from_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service = LiveService(),
    job_uid: str | None = None,
    now: datetime | None = None,
    days: int = RETENTION_DAYS,
    stale_days: int = STALE_DAYS,
    wave_size: int | None = WAVE_SIZE,
) -> DataFrame:
    """Load the warehouse from the live service as one job (the daily job by default) and report metrics per feed.

    Feeds run in catalog order. A templated feed waits for the earlier feeds that populate its id
    source table, so details for new matches are fetched in the same run. Fixed URLs are always requested;
    an id is skipped if another job fetched it successfully within the last ``stale_days``. The input
    folder only needs to contain the catalog.
    """
    store = Store(spark, data_dir, out_dir)
    feeds = read_catalog(spark, data_dir)
    now = now or utc_now()
    job_uid = job_uid or daily_job_uid(now)
    jobs = register_one(store, job_uid, now)
    recent_jobs = jobs.filter(
        (F.col("uid") != job_uid)
        & (F.col("load_date") > timestamp_ntz_literal(now - timedelta(days=stale_days)))
    )
    recently_fetched = _read_fetched_ids(store, recent_jobs)
    responses = []
    for feed_group in _split_by_dependency(feeds):
        requests = feed_requests(spark, feed_group, store.current).withColumn(
            "job_uid", F.lit(job_uid)
        )
        pending_requests = (
            requests
            if recently_fetched is None
            else anti_join(requests, recently_fetched, ["url"])
        )
        responses.append(
            with_job_id(fetch(store, pending_requests, service, wave_size), jobs)
        )
        _stage_and_load(store, feeds, responses[-1], now)
    store.purge(now, days)
    return _build_report(store, feeds, stack(responses))


def refresh_from_recording(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Run ``refresh_from_service`` against the ``service_recording`` table in the input folder.

    A URL missing from the recording is treated as a request with no response.
    """
    service = RecordedService.of_recording(
        read_table(spark, data_dir, "service_recording"), now
    )
    return refresh_from_service(
        spark, data_dir, out_dir, service, now=now, wave_size=None
    )


def _read_fetched_ids(store: Store, jobs: DataFrame) -> DataFrame | None:
    """Return the successful templated-URL responses for ``jobs``, or ``None`` if nothing has ever been fetched."""
    if not (responses_table := store.table(RESPONSES)).exists():
        return None
    successful = responses_table.read().filter(
        "outcome = 'ok' and request_id is not null"
    )
    return semi_join(
        successful, jobs.select(F.col("uid").alias("job_uid")), ["job_uid"]
    )


def _split_by_dependency(feeds: Sequence[Feed]) -> list[list[Feed]]:
    """Group ``feeds`` in order, starting a new group when a feed reads ids from a table the current group writes."""
    groups = [[]]
    for feed in feeds:
        if feed.templated and any(
            feed.id_source.startswith(f"{other.mapping.table}.") for other in groups[-1]
        ):
            groups.append([])
        groups[-1].append(feed)
    return groups


def _stage_and_load(
    store: Store, feeds: Sequence[Feed], responses: DataFrame, now: datetime
) -> None:
    """Publish and stage new ``responses``, then load each pending refresh commit."""
    staging = store.table(STAGING)
    refreshed_keys = store.table(REFRESHED_KEYS)
    size = F.col("data_package_size")
    with_origin = responses.withColumn("origin", F.to_json(F.struct(*REQUEST)))
    packages = split_into_packages(response_records(), size)
    packages_total = package_count(F.col("n_records"), size)
    stage_responses = partial(
        staging.stage_new,
        with_origin,
        packages,
        packages_total,
        ["sequence"],
        now,
        f"refresh{staging.next_number()}",
    )
    run_concurrently(store.spark, [stage_responses, partial(hand_on, store)])

    mappings = [feed.mapping for feed in feeds]
    progress = ProgressTracker(store.spark, store.path("progress/refresh"))
    commits = [
        commit
        for commit in staging.commits()
        if (commit.label or "").startswith("refresh")
    ]
    parts = {commit.label: commit.path for commit in commits}
    pending_paths = progress.pending(STAGING, parts)
    for commit in [commit for commit in commits if commit.path in pending_paths]:
        with Scratch(store.spark) as scratch:
            mapped = map_once(
                scratch, exclude_withdrawn_jobs(store, staging.read([commit])), mappings
            )
            grouped = mapped.groupBy(
                "job_id", "table_name", row_key(mappings).alias("key")
            )
            write_key_counts = partial(
                refreshed_keys.append,
                grouped.agg(F.count("*").alias("records")),
                commit.label,
            )
            run_concurrently(
                store.spark, [partial(load, store, mapped, mappings), write_key_counts]
            )
    progress.record([STAGING], parts)


def _build_report(
    store: Store, feeds: Sequence[Feed], responses: DataFrame
) -> DataFrame:
    one = F.lit(1)
    refreshed_keys = store.table(REFRESHED_KEYS)
    keys = refreshed_keys.read()
    if len(refreshed_keys.commits()) > 1:
        job_ids = responses.select("job_id").distinct()
        keys = semi_join(prune_by_range(keys, job_ids, "job_id"), job_ids, ["job_id"])
    key_counts = keys.groupBy("table_name", "key").agg(
        F.sum("records").alias("records")
    )
    counts = [
        literal_df(
            store.spark,
            [{"table_name": feed.name} for feed in feeds],
            "table_name string",
        ),
        responses.select(
            "table_name",
            one.alias("requests"),
            was_answered().cast("int").alias("answered"),
            package_count(F.col("n_records"), F.col("data_package_size")).alias(
                "packages"
            ),
        ),
        key_counts.select(
            "table_name",
            "records",
            F.when(F.isnull("key"), F.col("records")).alias("rejected"),
            F.when(F.isnotnull("key"), one).alias("keys_loaded"),
        ),
    ]
    table_rows = stack(
        store.current(f.mapping.table).select(F.lit(f.name).alias("table_name"))
        for f in feeds
    )
    return sum_by_key(
        [*counts, table_rows.withColumn("table_rows", one)],
        "table_name",
        REPORT_METRICS,
    )
