"""Versioned tables with atomic commits, so that an interrupted job never exposes a partial write.

Each write creates a new numbered commit folder, which becomes visible once Spark writes its
``_SUCCESS`` marker. Nothing is overwritten. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.operators.keyed import (
    semi_join,
    latest_per_key,
    literal_df,
    prune_by_range,
    anti_join,
    stack,
)
from feedmill.operators.ordered import range_partition_and_sort
from feedmill.sources import folders

COMMIT = "_commit"

# Commit kinds: full snapshot, appended rows, rows upserted by key, and partition overwrite.
FULL = "full"
APPEND = "append"
PATCH = "patch"
PARTITIONS = "partitions"
# A compacted patch that supersedes all earlier patches.
MERGED = "merged"


class Commit(NamedTuple):
    number: int
    kind: str
    label: str | None
    path: str


class StoredTable:
    """A table stored as a folder of commits and read as the latest full snapshot plus later commits.

    ``label`` is an idempotency key: a write is skipped if its label is already committed.
    Each instance caches the folder listing, so reopen the table to see commits from other writers.
    """

    # ``update`` rewrites the table if its base is below this size or its patch-to-base size ratio reaches this limit.
    rewrite_below_bytes = 128 << 20
    max_patched_share = 0.25
    # Patches are compacted into one when their count reaches this limit.
    max_patches = 16
    # ``remember`` compacts appends into a full snapshot when the live commit count exceeds this limit.
    max_appends = 256

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = partition_by
        self._format = file_format
        self._written: dict[Commit, StructType] = {}

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return [
            commit
            for commit, is_complete in self._started.items()
            if is_complete or self._has_marker(commit)
        ]

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current table version."""
        commits = self.commits()
        last_full, last_merged = (
            max((c.number for c in commits if c.kind == kind), default=0)
            for kind in (FULL, MERGED)
        )
        return [
            c
            for c in commits
            if c.number >= last_full
            and (c.number >= last_merged or c.kind not in (PATCH, MERGED))
        ]

    def next_number(self) -> int:
        """Return the next commit number."""
        return max((commit.number for commit in self._started), default=0) + 1

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, label: str | None) -> bool:
        return label is not None and any(
            commit.label == label for commit in self.commits()
        )

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read a snapshot from ``commits`` (default: the live commits). Later commits do not affect the result."""
        commits = self.live_commits() if commits is None else commits
        if not commits and not self._schema:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if not commits:
            return literal_df(self.spark, [], self._schema)
        patches = [commit for commit in commits if commit.kind in (PATCH, MERGED)]
        base_df = self.read_commits(
            [commit for commit in commits if commit not in patches]
        )
        if not patches:
            return base_df
        patches_df, keys = self._read_patches(patches)
        return stack(
            [
                anti_join(base_df, patches_df, keys),
                latest_per_key(patches_df, keys, COMMIT).drop(COMMIT),
            ]
        )

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by ``commits``."""
        commit_paths = [commit.path for commit in commits if commit.kind != PARTITIONS]
        latest_partition_paths = list(dict(self._partitions(commits)).values())
        schema = self._schema or self._written.get(commits[-1])
        return (
            self._reader()
            .load(commit_paths + latest_partition_paths, schema=schema)
            .drop(COMMIT)
        )

    def read_latest(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        return self.read_commits(self.commits()[-1:])

    def highest(self, column: str) -> int:
        """Return the maximum of a ``column`` that increases across commits, or 0 if it has no values.

        Scans commits newest first and stops at the first one with a non-null value.
        """
        for commit in reversed(self.live_commits()):
            if (
                max_value := self.read_commits([commit]).agg(F.max(column)).first()[0]
            ) is not None:
                return max_value
        return 0

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table contents with ``df``."""
        self._commit(df, FULL, label)

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._commit(df.hint("rebalance", *self._partition_by), PARTITIONS, None)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` atomically."""
        self._commit(df, APPEND, label)

    def remember(self, df: DataFrame, label: str, searched_by: str) -> DataFrame:
        """Append a batch to a history table that every batch reads, and return the batch as stored.

        Earlier batches are periodically compacted and sorted by the lookup column ``searched_by``.
        """
        if not self.has(label) and len(self.live_commits()) > self.max_appends:
            self._rewrite(range_partition_and_sort(self.read(), [searched_by]))
        self.append(df.sortWithinPartitions(searched_by), label)
        return self.read_latest()

    def unknown(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return anti_join(df, self.read(), keys) if self.exists() else df

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of ``df`` whose key is not already in the table."""
        self.append(self.unknown(df, keys))

    def update(
        self,
        affected_keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Apply ``transform``, which must only update or insert rows whose key is in ``affected_keys_df``.

        For a large table, only the relevant key ranges are scanned and only the affected rows are
        written, as a patch. A large table is sorted by key whenever it is fully rewritten.
        """
        if self.has(label):
            return
        keys = affected_keys_df.columns
        live_commits = self.live_commits()
        base_size, *patch_sizes = (
            folders.size_in_bytes(self.spark, commit.path) for commit in live_commits
        )
        if base_size < self.rewrite_below_bytes:
            self._rewrite(transform(self.read()), label)
        elif sum(patch_sizes) >= self.max_patched_share * base_size:
            self._rewrite(range_partition_and_sort(transform(self.read()), keys), label)
        else:
            if len(patch_sizes) >= self.max_patches:
                patches_df, _ = self._read_patches(
                    [
                        commit
                        for commit in live_commits
                        if commit.kind in (PATCH, MERGED)
                    ]
                )
                self._patch(
                    latest_per_key(patches_df, keys, COMMIT).drop(COMMIT),
                    keys,
                    MERGED,
                    None,
                )
            self._patch(
                transform(
                    semi_join(
                        prune_by_range(self.read(), affected_keys_df, keys[0]),
                        affected_keys_df,
                        keys,
                    )
                ),
                keys,
                PATCH,
                label,
            )

    def put(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        affected_keys_df: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by ``keys``. Pass ``affected_keys_df`` if there is a cheaper way to compute its keys."""
        if not self.exists():
            self.replace(df, label)
            return
        affected_keys_df = (
            df.select(*keys) if affected_keys_df is None else affected_keys_df
        )
        self.update(
            affected_keys_df,
            lambda existing_df: stack(
                [anti_join(existing_df, affected_keys_df, keys), df]
            ),
            label,
        )

    def unused_folders(self) -> list[str]:
        """List the paths of old versions, overwritten partitions and aborted writes for external cleanup."""
        live_commits = self.live_commits()
        stale_commit_paths = [
            c.path
            for c in self._started
            if live_commits
            and c.number < live_commits[-1].number
            and c not in live_commits
        ]
        partitions = self._partitions(live_commits)
        latest_paths = dict(partitions)
        return stale_commit_paths + [
            path for name, path in partitions if path != latest_paths[name]
        ]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self._format).option("basePath", self.path)

    @cached_property
    def _started(self) -> dict[Commit, bool]:
        """Map every started commit, oldest first, to whether it is known to be complete."""
        pattern = re.compile(rf"{COMMIT}=(\d+)-([a-z]+)(?:-(.+))?")
        matches = filter(
            None, map(pattern.fullmatch, folders.children(self.spark, self.path))
        )
        commits = [
            Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]
        return {commit: self._has_marker(commit) for commit in commits}

    def _has_marker(self, commit: Commit) -> bool:
        return folders.exists(self.spark, f"{commit.path}/_SUCCESS")

    def _partitions(self, commits: Sequence[Commit]) -> list[tuple[str, str]]:
        """List the (name, path) of each partition written by a partition overwrite, oldest first."""
        listings = {
            c.path: folders.children(self.spark, c.path)
            for c in commits
            if c.kind == PARTITIONS
        }
        return [
            (name, f"{path}/{name}")
            for path, names in listings.items()
            for name in names
            if "=" in name
        ]

    def _read_patches(self, patches: Sequence[Commit]) -> tuple[DataFrame, list[str]]:
        """Return the rows of ``patches`` with their commit column, and the key columns from the schema metadata."""
        patches_df = (
            self._reader()
            .option("mergeSchema", "true")
            .load([commit.path for commit in patches])
        )
        return patches_df, [
            field.name for field in patches_df.schema if field.metadata.get("key")
        ]

    def _patch(
        self, df: DataFrame, keys: Sequence[str], kind: str, label: str | None
    ) -> None:
        annotated_columns = [
            df[name].alias(name, metadata={"key": name in keys}) for name in df.columns
        ]
        self._commit(
            df.select(*annotated_columns).sortWithinPartitions(*keys), kind, label
        )

    def _rewrite(self, df: DataFrame, label: str | None = None) -> None:
        previous_base = self.live_commits()[0]
        self.replace(df, label)
        # Delete old versions so long-running streams don't fill the disk. Keep the previous one for active readers.
        for commit in [
            commit for commit in self._written if commit.number < previous_base.number
        ]:
            folders.delete_if_owned(self.spark, commit.path)
            del self._written[commit], self._started[commit]

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> None:
        if self.has(label):
            return
        number = self.next_number()
        name = "-".join(filter(None, [f"{number:010d}", kind, label]))
        commit = Commit(
            number,
            kind,
            label,
            folders.register_new_folder(self.spark, f"{self.path}/{COMMIT}={name}"),
        )
        self._started[commit] = False
        writer = df.write.format(self._format).partitionBy(*self._partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            commit.path
        )
        self._started[commit], self._written[commit] = True, df.schema
