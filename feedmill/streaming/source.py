"""Stream a table so that each row is read exactly once, even if the table is rewritten."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.schemas import TABLES
from feedmill.sources import folders
from feedmill.sources.lines import ENVELOPES
from feedmill.sources.staging import STAGING
from feedmill.sources.stored import APPEND, COMMIT, Commit, StoredTable
from feedmill.sources.tables import (
    Store,
    open_stored,
    list_source_tables,
    get_table_version,
)

# Key columns of each streamable table. The first column increases in arrival order.
ROW_KEYS = {
    STAGING: ["id", "uid"],
    "http_attempts": ["attempt_id"],
    ENVELOPES: ["line_id"],
}


@dataclass(frozen=True)
class IngestOptions:
    """Micro-batch size and trigger options for a streaming job.

    A backlog is read in about ``batches`` micro-batches, or more if they would exceed ``bytes_per_core``,
    unless ``files_per_batch`` is set. The job stops once it has caught up; if ``every`` sets a trigger
    interval, such as ``"1 minute"``, it keeps polling for new rows.
    """

    batches: int = 3
    bytes_per_core: int = 512 << 20
    files_per_batch: int | None = None
    every: str | None = None


class StreamSource:
    """Streaming source that reads the input table ``name`` for ``job``.

    A plain Parquet directory is streamed directly (``is_watched``), and each new file is read once.
    Other sources are not append-only, so the job reads only data registered by ``admit``.
    Completed append commits are read in place and their keys recorded. For a rewritten table or a
    single file, rows with new keys are copied. Retain old versions until the job has caught up.
    """

    def __init__(
        self, store: Store, job: str, name: str, intake: IngestOptions
    ) -> None:
        self.store = store
        self.job = job
        self.name = name
        self.intake = intake
        self._in_place, self._copies = (
            store.table(f"progress/{job}-{suffix}") for suffix in ("keys", "copies")
        )
        self._plain = f"{store.data_dir}/{name}.parquet"
        self.is_watched = self._is_one_table() and not (
            self._stored().exists() or self._is_one_file()
        )

    def admit(self) -> bool:
        """Register new source data for streaming. Return whether there may be new rows."""
        source_table = self._stored()
        progress_tables = (self._in_place, self._copies)
        if (live_commits := source_table.live_commits()) and self._is_one_table():
            last_admitted = max(
                (
                    commit_range[-1]
                    for table in progress_tables
                    for commit_range in _commit_ranges(table)
                ),
                default=0,
            )
            if not (
                new_commits := [
                    commit for commit in live_commits if commit.number > last_admitted
                ]
            ):
                return False
            label = f"commits-{new_commits[0].number}-{new_commits[-1].number}"
            df = source_table.read(live_commits)
            is_initial_load = not any(table.exists() for table in progress_tables)
            if (is_initial_load or last_admitted) and all(
                commit.kind == APPEND for commit in new_commits[is_initial_load:]
            ):
                self._in_place.append(
                    source_table.read_commits(new_commits).select(*ROW_KEYS[self.name]),
                    label,
                )
                return True
        else:
            label = get_table_version(self.store.spark, self.store.data_dir, self.name)
            df = self.store.source(self.name)
        if self._copies.has(label):
            return False
        for table in progress_tables:
            df = table.unknown(df, ROW_KEYS[self.name])
        self._copies.append(
            df.repartitionByRange(self._files_for_copy(), ROW_KEYS[self.name][0]), label
        )
        return True

    def read(self) -> DataFrame:
        """Stream the watched directory, or all registered data, using the table's declared schema."""
        if self.is_watched:
            return self._read_files(self._plain, [self._plain])
        source_table = self._stored()
        admitted_ranges = _commit_ranges(self._in_place)
        in_place_commits = [
            commit
            for commit in source_table.commits()
            if any(commit.number in commit_range for commit_range in admitted_ranges)
        ]
        df = self._read_commits(source_table, in_place_commits).union(
            self._read_commits(self._copies, self._copies.commits())
        )
        return (
            df.filter(source_table.is_kept(F.to_date("load_date")))
            if self.name == STAGING
            else df
        )

    def _stored(self) -> StoredTable:
        return open_stored(self.store.spark, self.store.data_dir, self.name)

    def _is_one_table(self) -> bool:
        return list_source_tables(self.store.spark, self.store.data_dir, self.name) == [
            self.name
        ]

    def _is_one_file(self) -> bool:
        return folders.is_file(self.store.spark, self._plain)

    def _files_for_copy(self) -> int:
        spark = self.store.spark
        size_mb = (
            math.ceil(folders.size_in_bytes(spark, self._plain) / 2**20)
            if self._is_one_file()
            else math.inf
        )
        files_per_batch = self.intake.files_per_batch or min(
            spark.sparkContext.defaultParallelism, size_mb
        )
        return self.intake.batches * files_per_batch

    def _read_commits(self, table: StoredTable, commits: list[Commit]) -> DataFrame:
        commit_numbers = (
            ",".join(f"{commit.number:010d}" for commit in commits) or "none"
        )
        return self._read_files(
            f"{table.path}/{COMMIT}={{{commit_numbers}}}-*",
            [commit.path for commit in commits],
        )

    def _read_files(self, path_glob: str, paths: list[str]) -> DataFrame:
        spark = self.store.spark
        ingest_options = self.intake
        max_batch_bytes = (
            ingest_options.bytes_per_core * spark.sparkContext.defaultParallelism
        )
        rate_limit = {"maxBytesPerTrigger": max_batch_bytes}
        if ingest_options.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": ingest_options.files_per_batch}
        elif (
            not ingest_options.every
            and sum(folders.size_in_bytes(spark, p) for p in paths)
            < ingest_options.batches * max_batch_bytes
        ):
            n_files = sum(len(folders.file_fingerprints(spark, path)) for path in paths)
            rate_limit = {
                "maxFilesPerTrigger": math.ceil(n_files / ingest_options.batches) or 1
            }
        return (
            spark.readStream.schema(TABLES[self.name])
            .options(recursiveFileLookup=True, **rate_limit)
            .parquet(path_glob)
        )


def _commit_ranges(table: StoredTable) -> list[range]:
    """Return the range of source commit numbers covered by each write to ``table``."""
    label_parts = [commit.label.split("-") for commit in table.commits()]
    return [
        range(int(parts[1]), int(parts[2]) + 1)
        for parts in label_parts
        if parts[0] == "commits"
    ]
