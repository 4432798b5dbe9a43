"""Streaming ingestion: load envelopes into staging, and staged packages into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.feeds import PRO_PLAYERS
from feedmill.functions.columns import fingerprint
from feedmill.functions.times import utc_now
from feedmill.operators.envelopes import (
    parse_envelopes,
    get_rejected_lines,
    with_packages,
)
from feedmill.operators.packaging import RESPONSE_KEY
from feedmill.operators.records import rejected_records
from feedmill.operators.upsert import drop_metadata_columns
from feedmill.plans.jobs import known_jobs, with_job_id
from feedmill.plans.loading import (
    QUARANTINE,
    load_table,
    map_once,
    tables_to_write,
    exclude_withdrawn_jobs,
)
from feedmill.session import run_concurrently
from feedmill.sources.catalog import read_mappings
from feedmill.sources.folders import Scratch
from feedmill.sources.lines import ENVELOPES
from feedmill.sources.staging import STAGING, StagingTable
from feedmill.sources.tables import Store
from feedmill.streaming.runner import deduplicate_stream, run_stream
from feedmill.streaming.source import IngestOptions, StreamSource


def stream_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
    show: str = PRO_PLAYERS.table,
) -> DataFrame:
    """Load the packages staged since the last run into every warehouse table, and return the table ``show``.

    Each row tracks its source record, so a late-arriving record never overwrites a newer one. The
    result matches a single batch load regardless of micro-batch boundaries, ordering or restarts.
    """
    store = Store(spark, data_dir, out_dir)
    mappings = read_mappings(spark, data_dir)

    def process_batch(packages_df: DataFrame, label: str) -> None:
        with Scratch(spark) as scratch:
            mapped_df = map_once(
                scratch, exclude_withdrawn_jobs(store, packages_df), mappings
            )
            mappings_by_table = tables_to_write(store, mapped_df, mappings)
            load_tasks = [
                partial(load_table, store, mapped_df, table_mappings, label)
                for table_mappings in mappings_by_table.values()
            ]
            run_concurrently(
                spark,
                [
                    *load_tasks,
                    lambda: store.table(QUARANTINE).append(
                        rejected_records(mapped_df), label
                    ),
                ],
            )

    run_stream(StreamSource(store, "load", STAGING, intake), process_batch)
    return drop_metadata_columns(store.current(show))


def stream_package_envelopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Package and stage envelopes as they arrive, and return the output staging table.

    Envelopes are deduplicated by content hash, regardless of line id or arrival time, so each
    is staged once. Invalid lines are written to ``quarantined_envelopes``.
    """
    store = Store(spark, data_dir, out_dir)
    staging = StagingTable(
        spark,
        store.path(STAGING),
        extra={"start_time": "string", "n_records": "bigint"},
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with Scratch(spark) as scratch:
            parsed_df = scratch.keep(
                with_packages(parse_envelopes(batch_df))
            ).withColumn("origin", F.hex("digest"))
            valid_df = with_job_id(
                parsed_df.filter(F.isnotnull("packages")), known_jobs(spark, data_dir)
            )
            run_concurrently(
                spark,
                [
                    lambda: staging.stage(
                        valid_df, F.col("packages"), ["line_id"], utc_now(), label
                    ),
                    lambda: store.table("quarantined_envelopes").append(
                        get_rejected_lines(parsed_df), label
                    ),
                ],
            )

    def deduplicate_envelopes(lines_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            lines_df.withColumn("digest", fingerprint("envelope")), "digest"
        )

    run_stream(
        StreamSource(store, "package", ENVELOPES, intake),
        process_batch,
        deduplicate_envelopes,
    )
    return staging.read().select(
        *RESPONSE_KEY,
        "start_time",
        "package_number",
        "packages_total",
        "n_records",
        "package"
    )
