"""Column and DataFrame helpers shared by the text operators."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedmill.functions.columns import all_of
from feedmill.sources.folders import Scratch

# Materialized lookup tables up to this measured size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
MAX_ID = 2**63 - 1
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty tokens. Null yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), f"{WHITESPACE_PATTERN}+"), "")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def id_sort_key(key: str) -> Column:
    """Return a nulls-last sort key for an integer id column."""
    return F.coalesce(F.col(key).cast("long"), F.lit(MAX_ID))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_work{uuid.uuid4().int}"


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive expression as a column, preventing Spark from re-evaluating it in downstream filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate ``struct_expr`` once and add its fields as columns, overwriting any with the same name."""
    name = temp_column_name()
    df = with_column_once(df, name, struct_expr)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def materialize_lookup_table(
    df: DataFrame, row_bytes: Column | int, scratch: Scratch | None = None
) -> DataFrame:
    """Materialize ``df`` for joins, with a broadcast hint if ``row_bytes`` sums to at most ``MAX_BROADCAST_BYTES``.

    Without ``scratch``, the data is retained until the application ends, so lazily evaluated results can read it.
    """
    observation = Observation()
    observed = df.observe(
        observation, F.zeroifnull(F.sum(F.lit(row_bytes))).alias("bytes")
    )
    materialized = (scratch or Scratch(df.sparkSession)).keep(observed)
    return (
        F.broadcast(materialized)
        if observation.get["bytes"] <= MAX_BROADCAST_BYTES
        else materialized
    )


def join_on_expressions(
    df: DataFrame, table: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Equi-join ``df`` to ``table``, where ``keys`` maps each join key in ``table`` to an expression over ``df``.

    The join keys of ``table`` are dropped from the result, so ``df`` may have columns with the same names.
    """
    temp_names = {key: temp_column_name() for key in keys}
    join_condition = all_of(
        expr == F.col(temp_names[key]) for key, expr in keys.items()
    )
    return df.join(table.withColumnsRenamed(temp_names), join_condition, how).drop(
        *temp_names.values()
    )
