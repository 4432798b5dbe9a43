"""Staging retention jobs: archive and purge expired packages, and remove duplicates left by reruns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.columns import fingerprint
from feedmill.functions.times import DEFAULT_CLOCK
from feedmill.operators.keyed import (
    semi_join,
    null_safe_join,
    prune_by_range,
    anti_join,
)
from feedmill.operators.packaging import RESPONSE_KEY, package_length
from feedmill.schemas import TABLES
from feedmill.sources.folders import materialize
from feedmill.sources.staging import RETENTION_DAYS, STAGING, is_expired
from feedmill.sources.tables import Store, open_stored

ARCHIVE_FOLDERS = ["load_day", "feed_folder"]


def purge_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: date = DEFAULT_CLOCK,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete staged packages loaded before the retention cutoff, which is midnight ``days`` days before ``now``.

    Packages without a load date are retained. Daily partitions written by earlier runs are dropped from the
    table and listed in ``folders_to_remove``, as the library does not delete folders it does not own.
    Returns the stored staging table after the purge.
    """
    store = Store(spark, data_dir, out_dir)
    staging = store.adopt(STAGING)
    store.purge(now, days)
    return staging.read()


def archive_expired_packages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: date = DEFAULT_CLOCK,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Copy the packages that the next purge will delete to ``package_archive``, partitioned by day and feed.

    Each package is appended only once, so late-arriving data cannot overwrite a day that has already
    been purged from staging. Returns a summary of the whole archive per day and feed.
    """
    store = Store(spark, data_dir, out_dir)
    schema = f"{TABLES[STAGING]}, load_day date, feed_folder string"
    archive = store.table(
        "package_archive", schema=schema, partition_by=ARCHIVE_FOLDERS
    )
    # Not every string is a valid partition folder name, so the exact feed name stays in the data files.
    feed_folder = F.when(
        F.col("table_name").rlike(r"\A\w{1,100}\z"), F.col("table_name")
    ).otherwise("other")
    staging = open_stored(spark, data_dir, STAGING)
    packages_df = (
        staging.read_expiring(now, days) if staging.exists() else store.source(STAGING)
    )
    expired_df = packages_df.filter(is_expired(now, days))
    to_archive_df = expired_df.withColumns(
        {"load_day": F.to_date("load_date"), "feed_folder": feed_folder}
    )
    if archive.exists():
        to_archive_df = anti_join(
            to_archive_df,
            prune_by_range(archive.read(), to_archive_df, "load_day"),
            ["uid"],
        )
    archive.append(to_archive_df.hint("rebalance", *ARCHIVE_FOLDERS))

    job_stats_df = (
        archive.read()
        .groupBy("load_day", "table_name", "job_id")
        .agg(
            F.count("*").alias("packages"),
            F.sum(package_length(F.col("package"))).alias("records"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    return job_stats_df.groupBy("load_day", "table_name").agg(
        F.sum("packages").alias("packages"),
        F.zeroifnull(F.sum("records")).alias("records"),
        F.count("job_id").alias("jobs"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )


def delete_repeated_packages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite staging to remove duplicate packages left by reruns, keeping the latest in each group.

    The deduplication key is job, feed, request, package number and content; rows without a job are always kept.
    Returns one row per input row, with a ``deleted`` flag and the id of the retained package.
    """
    store = Store(spark, data_dir, out_dir)
    packages_df = store.current(STAGING)
    dedup_keys = [*RESPONSE_KEY, "package_number", "text"]
    hashed_df = (
        packages_df.filter(F.isnotnull("job_id"))
        .withColumn("text", fingerprint("package"))
        .select("id", *dedup_keys)
    )
    duplicate_groups_df = (
        hashed_df.groupBy(*dedup_keys)
        .agg(F.max("id").alias("kept_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    deleted_df = materialize(
        null_safe_join(hashed_df, duplicate_groups_df, dedup_keys)
        .filter("id != kept_id")
        .select("id", "kept_id")
    )
    store.table(STAGING).retire(semi_join(packages_df, deleted_df, ["id"]))
    store.table(STAGING).replace(anti_join(packages_df, deleted_df, ["id"]))
    return packages_df.join(deleted_df, "id", "left").select(
        "id",
        "table_name",
        F.isnotnull("kept_id").alias("deleted"),
        F.coalesce("kept_id", "id").alias("kept_id"),
    )
