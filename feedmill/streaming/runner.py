"""Run streaming jobs in micro-batches with exactly-once semantics.

Jobs must handle arbitrarily late data, so they set no watermark. State is kept on disk,
in RocksDB or in stored tables, and each micro-batch accesses only its own keys.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.session import is_local
from feedmill.sources import folders
from feedmill.streaming.source import StreamSource

# Transformation applied to the source stream before it reaches a job's batch handler.
Preparation = Callable[[DataFrame], DataFrame]

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    source: StreamSource,
    process_batch: Callable[[DataFrame, str], None],
    transform: Preparation = lambda df: df,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and a label for its writes.

    Checkpoints are stored in the output folder. After a restart, the last batch may be replayed
    with the same rows and label, so writes that use the label are idempotent.
    """
    spark = source.store.spark
    job = source.job
    trigger_interval = source.intake.every

    def run_query(**trigger_options: object) -> None:
        writer = (
            transform(source.read())
            .writeStream.outputMode("update")
            .trigger(**trigger_options)
        )
        writer = writer.option(
            "checkpointLocation", source.store.path(f"progress/{job}")
        )
        with _stream_defaults(spark):
            query = writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, f"{job}-{batch_id}")
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    if source.is_watched:
        run_query(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        return
    source.admit()
    run_query(availableNow=True)
    poll_seconds = (
        trigger_interval
        and spark.range(1)
        .select(F.expr(f"interval '{trigger_interval}'"))
        .first()[0]
        .total_seconds()
    )
    while trigger_interval:
        time.sleep(poll_seconds)
        if source.admit():
            run_query(availableNow=True)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` over the lifetime of the stream.

    Spark shuffles all rows for a key to the task that holds its state. Deduplicating each Arrow
    batch before the shuffle keeps a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def upsert_stream_aggregate(
    source: StreamSource, aggregate: Preparation, keys: list[str]
) -> DataFrame:
    """Upsert a streaming aggregation by ``keys`` into the stored table named after the job, and return its rows."""
    store = source.store
    table = source.store.table(source.job)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Materialize first: the aggregation must be evaluated once, even if this batch is already committed.
        with folders.Scratch(store.spark) as scratch:
            table.put(scratch.keep(batch_df), keys, label)

    run_stream(source, process_batch, aggregate)
    return (
        table.read()
        if table.exists()
        else store.spark.createDataFrame([], aggregate(source.read()).schema)
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset Spark configs so that a streaming query copies them at startup."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
