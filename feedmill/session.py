"""Spark session setup and the configuration that the jobs rely on."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import feedmill

REQUIRED_SETTINGS = {
    # Timestamps are stored as UTC without a time zone, and Spark's time functions use the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # If a JSON object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning defaults, applied only if the session has not already set them.
DEFAULT_SETTINGS = {
    # Split skewed join partitions across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark detects skew by compressed size, which underestimates partitions with many duplicates.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The JVM does not JIT-compile methods above this size, which a projection over all feeds would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# By default, partition discovery runs one task per daily partition, which only adds overhead in local mode.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "2"}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 12


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session. Also called whenever a table is read through the library."""
    defaults = (
        DEFAULT_SETTINGS | LOCAL_SETTINGS if is_local(spark) else DEFAULT_SETTINGS
    )
    for key, value in (REQUIRED_SETTINGS | defaults).items():
        if key in REQUIRED_SETTINGS or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Pickle the Python helpers by value, so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(feedmill)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("feedmill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions in a thread pool, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
