"""Test helpers for writing small tables and comparing results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.schemas import TABLES
from feedmill.sources.stored import StoredTable
from feedmill.sources.tables import read_warehouse
from feedmill.sql import read_sql


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def package(package_id: int, feed: str, records: list, **overrides) -> dict:
    """Build a staged package row that holds a complete response unless changed by ``overrides``."""
    defaults = {
        "package_number": 0,
        "packages_total": 1,
        "job_id": 1,
        "load_date": datetime(2024, 3, 1),
    }
    base_row = {
        "id": package_id,
        "uid": f"uid-{package_id}",
        "table_name": feed,
        "package": json.dumps(records),
    }
    return base_row | defaults | {"request_id": None} | overrides


@contextmanager
def stopping_at(
    table: str, after_writing: bool = False, skip: int = 0
) -> Iterator[None]:
    """Inject a crash into a write to ``table`` after ``skip`` successful writes, and assert that the block raises.

    The crash leaves the files written but uncommitted. With ``after_writing``, it occurs just after the commit.
    """
    original_commit = StoredTable._commit
    write_counter = count()

    def commit_and_crash(stored_table: StoredTable, *args) -> None:
        original_commit(stored_table, *args)
        if Path(stored_table.path).name == table and next(write_counter) >= skip:
            if not after_writing:
                Path(stored_table.commits()[-1].path, "_SUCCESS").unlink()
            raise SimulatedCrash("stopped on purpose")

    with patch.object(StoredTable, "_commit", commit_and_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write ``rows`` to Parquet using the schema of ``table_name``; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table_name, rows in tables.items():
        write_file(Path(folder, f"{table_name}.parquet"), table_name, rows)
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def read_envelopes(folder: str, table_name: str) -> list[dict]:
    """Read an envelope table, assert that line ids are unique, and drop ``line_id`` and ``received_at``."""
    lines = read_lines(folder, table_name)
    assert len({line.pop("line_id") for line in lines}) == len(
        [line.pop("received_at") for line in lines]
    )
    return lines


def read_lines(folder: str, table_name: str) -> list:
    """Read and parse the JSON lines of a stored text table."""
    commits = StoredTable(
        SparkSession.active(), f"{folder}/{table_name}"
    ).live_commits()
    files = [file for commit in commits for file in Path(commit.path).glob("part-*")]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(job_name: str, folder: str) -> pa.Table:
    """Run a job's SQL in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if (path := Path(folder, f"{table}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(read_sql(job_name)).to_arrow_table()


def assert_same_rows(
    actual: list[dict], expected: list[dict], json_columns: tuple[str, ...] = ()
) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and ``json_columns`` by parsed value."""

    def normalize_rows(rows: list[dict]) -> list[dict]:
        parsed_rows = [
            {
                name: json.loads(value) if name in json_columns and value else value
                for name, value in row.items()
            }
            for row in rows
        ]
        return sorted(
            parsed_rows,
            key=lambda row: json.dumps(
                _without_floats(row), default=str, sort_keys=True
            ),
        )

    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_same_warehouse(
    spark: SparkSession, folder: str, expected_folder: str
) -> None:
    actual_tables = read_warehouse(spark, folder)
    expected_tables = read_warehouse(spark, expected_folder)
    assert len(actual_tables) == len(expected_tables) == 8
    for table_name in actual_tables:
        assert_same_rows(
            collect_rows(actual_tables[table_name]),
            collect_rows(expected_tables[table_name]),
        )


def _without_floats(value):
    if isinstance(value, dict):
        return {name: _without_floats(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_without_floats(item) for item in value]
    return None if isinstance(value, float) else value


def _is_close(found, wanted) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return (
        math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(found, float)
        else found == wanted
    )
