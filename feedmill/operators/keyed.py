"""Skew-tolerant joins and aggregations by key."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedmill.functions.columns import all_of, typed_literal, integer_divide

# ``prune_by_range`` groups values into RANGE_CELLS equal-width buckets, then merges them into at most MAX_RANGES.
RANGE_CELLS = 4096
MAX_RANGES = 16


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_df(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from configuration rows without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def sum_by_key(
    dfs: Iterable[DataFrame], key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count_cols`` per ``key`` across ``dfs`` with one shuffle and no join. Missing columns count as zero."""
    unioned = stack(dfs)
    sums = [F.sum(name if name in unioned.columns else F.lit(0)) for name in count_cols]
    return unioned.groupBy(key).agg(
        *[F.zeroifnull(total).alias(name) for name, total in zip(count_cols, sums)]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys.

    Also use this to join rows to an aggregate of their own group. A regular join would
    reuse the aggregate's partitioning, and Spark can only split a skewed key across tasks
    when both sides read directly from a shuffle, as they do here.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, using null-safe equality."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def prune_by_range(
    history: DataFrame, incoming: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Filter ``history`` to rows where ``column`` is null or within a few ranges covering its ``incoming`` values.

    Integer ranges exclude the largest gaps and are padded by ``margin``. The bounds are literals,
    so predicate pushdown skips files and pages outside them, and a single old outlier causes
    only its own range of a long history to be scanned.
    """
    value = F.col(column)
    is_integral = isinstance(incoming.schema[column].dataType, IntegralType)
    bucket = F.pmod(F.xxhash64(value), MAX_RANGES)
    if is_integral:
        low, high = incoming.agg(
            F.zeroifnull(F.min(value)), F.zeroifnull(F.max(value))
        ).first()
        bucket = integer_divide(value.cast("bigint"), (high - low) // RANGE_CELLS + 1)
    bucket_bounds = (
        incoming.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
    )
    ranges = sorted(row[1:] for row in bucket_bounds.collect())
    if is_integral and ranges:
        split_indices = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )[: MAX_RANGES - 1]
        segments = pairwise([0, *sorted(split_indices), len(ranges)])
        ranges = [
            (ranges[start][0] - margin, ranges[end - 1][1] + margin)
            for start, end in segments
        ]
    return history.filter(
        reduce(or_, [value.between(low, high) for low, high in ranges], value.isNull())
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key, plus any additional ``aggregates``.

    Partial aggregation means each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), order_by).alias("_last")
    aggregated = df.groupBy(*keys).agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return aggregated.select(*keys, "_last.*", *aggregates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so large groups stay cheap.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def collect_ordered_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect ``value`` into an array sorted by ``order_by``, including nulls. Use only for groups of bounded size."""
    entry = F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]
