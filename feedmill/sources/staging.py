"""Staging table for record packages awaiting load, partitioned by load day."""

import posixpath
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.columns import bind
from feedmill.functions.times import timestamp_ntz_literal, retention_start
from feedmill.operators.keyed import anti_join, stack
from feedmill.operators.ordered import range_partition_and_sort, increasing_id
from feedmill.operators.packaging import RESPONSE_KEY, package_uid
from feedmill.schemas import TABLES
from feedmill.sources import folders
from feedmill.sources.stored import Commit, StoredTable

STAGING = "staged_packages"
RETENTION_DAYS = 60
# Tombstone table stored next to staging. Holds the PACKAGE_KEY of every removed package.
RETIRED = "retired_packages"
PACKAGE_KEY = ["uid", *RESPONSE_KEY, "package_number", "packages_total"]

_RETENTION_CUTOFF_PREFIX = "_kept_from_"
# Cluster rows by feed within each file so that single-feed jobs can skip other feeds' Parquet pages.
_FILE_ORDER = ["load_day", "table_name", "id"]


def is_expired(as_of: date, retention_days: int = RETENTION_DAYS) -> Column:
    """Check if ``load_date`` precedes midnight ``retention_days`` before ``as_of``. Null dates never expire."""
    return F.isnotnull("load_date") & (
        F.col("load_date")
        < timestamp_ntz_literal(retention_start(as_of, retention_days))
    )


class StagingTable(StoredTable):
    """Staged packages, partitioned by load day so that a purge neither rewrites data nor reads payloads.

    ``extra`` maps the names of additional columns to their data types.
    """

    def __init__(
        self, spark: SparkSession, path: str, extra: Mapping[str, str] | None = None
    ) -> None:
        column_defs = TABLES[STAGING].split(", ") + [
            f"{name} {data_type}" for name, data_type in (extra or {}).items()
        ]
        super().__init__(
            spark,
            path,
            ", ".join([*column_defs, "load_day date"]),
            partition_by=["load_day"],
        )
        self._columns = [column_def.split()[0] for column_def in column_defs]
        self.retired = StoredTable(spark, f"{posixpath.dirname(path)}/{RETIRED}")

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        return (
            super()
            .read(commits)
            .filter(self.is_kept(F.col("load_day")))
            .select(*self._columns)
        )

    def read_expiring(
        self, as_of: date, retention_days: int = RETENTION_DAYS
    ) -> DataFrame:
        """Return the packages that a purge would drop, scanning only their partitions."""
        load_day = F.col("load_day")
        return (
            super()
            .read()
            .filter(
                self.is_kept(load_day)
                & (load_day < retention_start(as_of, retention_days))
            )
            .select(*self._columns)
        )

    def is_kept(self, load_day: Column) -> Column:
        """Return a predicate that is true if ``load_day`` has not been purged."""
        cutoff = self._kept_from()
        return (
            F.isnull(load_day) | (load_day >= F.lit(cutoff).cast("date"))
            if cutoff
            else F.lit(True)
        )

    def ever_staged(self) -> DataFrame:
        """Return the ``PACKAGE_KEY`` of all current and retired packages. An interrupted purge may leave duplicates."""
        return stack(
            [
                self.read().select(*PACKAGE_KEY),
                *([self.retired.read()] if self.retired.exists() else []),
            ]
        )

    def retire(self, packages_df: DataFrame) -> None:
        """Write tombstones for packages about to be removed, so that they are never staged again."""
        self.retired.append(packages_df.select(*PACKAGE_KEY))

    def unknown(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return anti_join(df, self.ever_staged(), keys) if self.exists() else df

    def append(self, df: DataFrame, label: str | None = None) -> None:
        super().append(self._by_day(df).sortWithinPartitions(*_FILE_ORDER), label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        super().replace(
            self._by_day(df)
            .hint("rebalance", "load_day")
            .sortWithinPartitions(*_FILE_ORDER),
            label,
        )

    def stage_new(
        self,
        responses_df: DataFrame,
        packages: Column,
        package_count: Column,
        order_by: Sequence[str],
        load_time: datetime,
        label: str | None = None,
    ) -> None:
        """Stage packages as ``stage`` does, skipping any whose uid has been staged before.

        ``package_count`` is the number of packages in each response. A response that was previously
        staged with a different package count is treated as complete.
        """
        responses_df = responses_df.filter(package_count > 0)
        if self.exists():
            package_numbers = F.explode(
                F.sequence(F.lit(0), package_count.cast("int") - 1)
            ).alias("number")
            expected_df = responses_df.select(
                "origin", package_count.alias("total"), package_numbers
            ).withColumn("uid", package_uid("number"))
            status_df = (
                expected_df.join(self.ever_staged(), "uid", "left")
                .groupBy("origin")
                .agg(
                    F.expr(
                        "sort_array(collect_list(number) filter (where packages_total is null)) as missing"
                    ),
                    F.expr("count_if(packages_total != total) as recut"),
                )
            )
            incomplete_df = status_df.filter("size(missing) > 0 and recut = 0").select(
                "origin", "missing"
            )
            responses_df = responses_df.join(incomplete_df, "origin")
            packages = bind(
                packages,
                lambda all_packages: F.transform(
                    "missing", lambda index: all_packages[index]
                ),
            )
        self.stage(responses_df, packages, order_by, load_time, label)

    def stage(
        self,
        responses_df: DataFrame,
        packages: Column,
        order_by: Sequence[str],
        load_time: datetime,
        label: str | None = None,
    ) -> None:
        """Explode and append each response's ``packages``, assigning ``load_time`` and ids above the current maximum.

        ``responses_df`` must have ``job_id``, ``table_name``, ``request_id`` and ``origin``, the string
        that uids are derived from. Ids increase by ``order_by``, then by position in the ``packages``
        array, which is evaluated only after the sort.
        """
        if self.has(label):
            return
        if load_time.date().isoformat() < self._kept_from():
            raise ValueError(
                f"packages loaded at {load_time} would be lost: staging is purged up to {self._kept_from()}"
            )
        packages_df = range_partition_and_sort(responses_df, order_by).select(
            "*", F.inline(packages)
        )
        metadata_columns = {
            "id": increasing_id(self.highest("id")),
            "uid": package_uid("package_number"),
            "load_date": timestamp_ntz_literal(load_time),
        }
        self.append(packages_df.withColumns(metadata_columns), label)

    def purge(self, as_of: date, retention_days: int = RETENTION_DAYS) -> list[str]:
        """Drop the packages loaded more than ``retention_days`` days before ``as_of``.

        A single marker file removes them from the table atomically. Expired partitions written
        by this run are then deleted. The library does not own partitions from earlier runs, so
        their paths are returned for external cleanup.
        """
        old_cutoff = self._kept_from()
        new_cutoff = max(old_cutoff, retention_start(as_of, retention_days).isoformat())
        expired_partitions = self._days_before(new_cutoff)
        if any(
            partition >= f"load_day={old_cutoff}" for _, partition in expired_partitions
        ):
            self.retire(self.read_expiring(as_of, retention_days))
        folders.touch(self.spark, f"{self.path}/{_RETENTION_CUTOFF_PREFIX}{new_cutoff}")
        return [
            f"{path}/{partition}"
            for path, partition in expired_partitions
            if not folders.delete_if_owned(self.spark, path, partition)
        ]

    def unused_folders(self) -> list[str]:
        superseded = super().unused_folders()
        purged = self._days_before(self._kept_from())
        return superseded + [
            f"{path}/{partition}"
            for path, partition in purged
            if path not in superseded
        ]

    def _days_before(self, cutoff: str) -> list[tuple[str, str]]:
        """List the (commit path, name) of each partition before ``cutoff``, excluding the null partition."""
        cutoff_partition = f"load_day={cutoff}"
        entries = [
            (c.path, name)
            for c in self.commits()
            for name in folders.children(self.spark, c.path)
        ]
        return [
            (path, name)
            for path, name in entries
            if re.match(r"load_day=\d", name) and name < cutoff_partition
        ]

    def _kept_from(self) -> str:
        markers = [
            name
            for name in folders.children(self.spark, self.path)
            if name.startswith(_RETENTION_CUTOFF_PREFIX)
        ]
        return max(markers, default="").removeprefix(_RETENTION_CUTOFF_PREFIX)

    def _by_day(self, packages_df: DataFrame) -> DataFrame:
        return packages_df.select(
            *self._columns, F.to_date("load_date").alias("load_day")
        )
