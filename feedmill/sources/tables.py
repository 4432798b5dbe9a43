"""Table readers and access to a job's output folder.

A table is either ``NAME.parquet`` (a Parquet file or folder) or ``NAME/`` (a stored table
written by an earlier job), so one job's output folder can be the next job's input.
"""

import logging
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.keyed import literal_df, anti_join, stack
from feedmill.operators.upsert import drop_metadata_columns
from feedmill.schemas import TABLES, WAREHOUSE_TABLES
from feedmill.session import configure
from feedmill.sources import folders
from feedmill.sources.lines import (
    ENVELOPES,
    EXTRACT_LINES,
    RESTAMPED_LINES,
    EnvelopeLines,
)
from feedmill.sources.staging import RETIRED, STAGING, StagingTable
from feedmill.sources.stored import StoredTable

# The only optional warehouse table: it does not exist until its feed has been loaded.
OPTIONAL_TABLE = "heroes_matchups_dim"
PENDING_DELETIONS = "folders_to_remove"
# Typical size of a Parquet row group, the smallest unit that a task reads.
ROW_GROUP_BYTES = 128 << 20


def open_stored(
    spark: SparkSession, folder: str, name: str, **table_options
) -> StoredTable:
    """Open the stored table ``name`` in ``folder``. The table does not have to exist yet."""
    path = f"{folder}/{name}"
    if name in (EXTRACT_LINES, RESTAMPED_LINES):
        return EnvelopeLines(spark, path)
    return (
        StagingTable(spark, path)
        if name == STAGING
        else StoredTable(spark, path, **table_options)
    )


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return (
        folders.exists(spark, f"{folder}/{name}.parquet")
        or open_stored(spark, folder, name).exists()
    )


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a stored table, or plain Parquet files using their declared schema if there is one.

    The envelopes table also includes the folder's extracted and restamped lines. A restamped
    line replaces the original with the same ``line_id``.

    Set ``spread`` before expensive per-row work to rebalance a small table that has too few
    files to use every core. Larger tables are never shuffled for this.
    """
    configure(spark)
    df = None
    for source in list_source_tables(spark, folder, name):
        source_df = _read_single_table(spark, folder, source, spread)
        if df is not None and source == RESTAMPED_LINES:
            df = anti_join(df, source_df, ["line_id"])
        df = source_df if df is None else stack([df, source_df])
    return df


def list_source_tables(spark: SparkSession, folder: str, name: str) -> list[str]:
    """List the physical tables in ``folder`` that make up the logical table ``name``."""
    candidates = (
        [ENVELOPES, EXTRACT_LINES, RESTAMPED_LINES] if name == ENVELOPES else []
    )
    return [source for source in candidates if has_table(spark, folder, source)] or [
        name
    ]


def list_table_parts(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """Return the paths of a table's live commits or plain files, keyed by unique fingerprint."""
    if not (live_commits := open_stored(spark, folder, name).live_commits()):
        return folders.file_fingerprints(spark, f"{folder}/{name}.parquet")
    return {
        fingerprint: c.path
        for c in live_commits
        for fingerprint in folders.file_fingerprints(spark, f"{c.path}/_SUCCESS")
    }


def read_parts(
    spark: SparkSession, folder: str, name: str, paths: Collection[str]
) -> DataFrame:
    """Read selected ``paths`` from ``list_table_parts``. The table must only ever be appended to or replaced."""
    if not paths:
        return read_table(spark, folder, name).limit(0)
    if (table := open_stored(spark, folder, name)).exists():
        return table.read(
            [commit for commit in table.commits() if commit.path in paths]
        )
    path = f"{folder}/{name}.parquet"
    reader = (
        spark.read
        if folders.is_file(spark, path)
        else spark.read.option("basePath", path)
    )
    return _rebalance_if_needed(
        reader.load(sorted(paths), format="parquet", schema=TABLES[name]), path
    )


def get_table_version(spark: SparkSession, folder: str, name: str) -> str:
    """Return a version label that changes whenever the data read by ``read_table`` changes."""
    fingerprints = sorted(
        fingerprint
        for source in list_source_tables(spark, folder, name)
        for fingerprint in list_table_parts(spark, folder, source)
    )
    return f"input{uuid.uuid5(uuid.NAMESPACE_OID, ' '.join(fingerprints)).hex}"


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the warehouse tables by name. Raise ``FileNotFoundError`` if a required table is missing."""
    missing = [name for name in WAREHOUSE_TABLES if not has_table(spark, folder, name)]
    if missing_required := [name for name in missing if name != OPTIONAL_TABLE]:
        raise FileNotFoundError(
            f"{folder} lacks the warehouse tables {missing_required}"
        )
    return {
        name: read_table(spark, folder, name)
        for name in WAREHOUSE_TABLES
        if name not in missing
    }


class Store:
    """A job's writable output folder, overlaid on its read-only input folder.

    If ``out_dir`` is omitted, a new folder is created under the shared folder. Rerunning a job
    with the same ``out_dir`` resumes from the existing output.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.out_dir = out_dir or folders.new_folder(spark, "output")
        self._tables: dict[str, StoredTable] = {}

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def source(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table from the input folder."""
        return read_table(self.spark, self.data_dir, name, spread)

    def table(self, name: str, **table_options) -> StoredTable:
        """Open a table in the output folder. The table does not have to exist yet."""
        return self._tables.setdefault(
            name, open_stored(self.spark, self.out_dir, name, **table_options)
        )

    def lines(self, name: str) -> StoredTable:
        """Open a text-format table in the output folder, with one line per row."""
        return self.table(name, file_format="text")

    def current(self, name: str) -> DataFrame | None:
        """Read a table from the output folder, falling back to the input folder.

        If it is in neither, return an empty DataFrame, or ``None`` if it has no declared schema.
        """
        if self.table(name).exists():
            return self.table(name).read()
        if (input_table := open_stored(self.spark, self.data_dir, name)).exists():
            return input_table.read()
        if has_table(self.spark, self.data_dir, name):
            return self.source(name)
        return literal_df(self.spark, [], TABLES[name]) if name in TABLES else None

    def original(self, name: str) -> DataFrame | None:
        """Read the input table that seeded the output table, or return ``None`` if it started empty."""
        if (
            self.data_dir != self.out_dir
            and (input_table := open_stored(self.spark, self.data_dir, name)).exists()
        ):
            return input_table.read()
        path = f"{self.data_dir}/{name}.parquet"
        return (
            _read_files(self.spark, path, name)
            if folders.exists(self.spark, path)
            else None
        )

    def adopt(self, name: str) -> StoredTable:
        """Sync an input table with ``id`` and ``uid`` columns to the output folder, and return the copy.

        The first call copies the table; later calls append new input rows. Ids must be unique and
        increasing, so ``ValueError`` is raised if a new id does not exceed the copy's maximum id.
        """
        table = self.table(name)
        if table.exists() and (
            self.data_dir == self.out_dir
            or not has_table(self.spark, self.data_dir, name)
        ):
            return table
        if table.has(version := get_table_version(self.spark, self.data_dir, name)):
            return table
        if name == STAGING and has_table(self.spark, self.data_dir, RETIRED):
            table.retired.append_new(self.source(RETIRED), ["uid"])
        if not table.exists():
            table.replace(self.current(name), version)
            return table
        new_rows_df = table.unknown(self.source(name), ["uid"])
        min_new_id = new_rows_df.agg(F.min("id")).first()[0]
        max_existing_id = table.read().agg(F.max("id")).first()[0]
        if (
            min_new_id is not None
            and max_existing_id is not None
            and min_new_id <= max_existing_id
        ):
            raise ValueError(
                f"{name} has new rows from id {min_new_id}, but the table in {self.out_dir} is at {max_existing_id} already; "
                "write to another folder, or make that one the input"
            )
        table.append(new_rows_df, version)
        return table

    def purge(self, as_of: date, retention_days: int) -> None:
        """Purge the output staging table, recording folders not owned by this run in ``PENDING_DELETIONS``."""
        pending_paths = self.table(STAGING).purge(as_of, retention_days)
        pending_table = self.table(PENDING_DELETIONS)
        if pending_paths or pending_table.exists():
            pending_table.replace(
                literal_df(
                    self.spark,
                    [{"path": path} for path in pending_paths],
                    "path string",
                )
            )
        if pending_paths:
            logging.getLogger(__name__).warning(
                "%d purged folders are still stored; see %s",
                len(pending_paths),
                pending_table.path,
            )


def _read_single_table(
    spark: SparkSession, folder: str, name: str, spread: bool
) -> DataFrame:
    if (table := open_stored(spark, folder, name)).exists():
        return drop_metadata_columns(table.read())
    path = f"{folder}/{name}.parquet"
    df = _read_files(spark, path, name)
    return _rebalance_if_needed(df, path) if spread else df


def _read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.load(path, format="parquet", schema=TABLES.get(name))


def _rebalance_if_needed(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    needs_rebalance = (
        folders.count_files(spark, path) < cores
        and folders.size_in_bytes(spark, path) < cores * ROW_GROUP_BYTES
    )
    return df.hint("rebalance") if needs_rebalance else df
