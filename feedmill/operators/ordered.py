"""Skew-tolerant row numbering, running totals, run detection and as-of joins.

A window function processes each group in a single task. Here rows are first range-partitioned by
(group, order) into balanced slices, so a large group spans many slices. Windows run within a slice,
and a broadcast table with at most one row per slice carries over aggregates from preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.columns import typed_literal
from feedmill.operators.keyed import null_safe_join, stack
from feedmill.sources.folders import Scratch, materialize

SLICE = "_slice"


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``. Spark reads it twice, first to sample the range boundaries."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def increasing_id(after: int = -1) -> Column:
    """Generate unique, non-consecutive ids above ``after`` that increase in ``range_partition_and_sort`` order.

    The ids depend on the partition boundaries, so materialize the rows before relying on them.
    """
    return F.monotonically_increasing_id() + (after + 1)


def with_row_index(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    scratch: Scratch | None = None,
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based index by ``order``, which must be unique. Also returns the row count.

    The rows are materialized in ``scratch`` if given, and otherwise kept until the application ends.
    """
    sliced = range_partition_and_sort(df, order).withColumns(
        {name: increasing_id(), SLICE: F.spark_partition_id()}
    )
    materialized = (scratch or Scratch(df.sparkSession)).keep(sliced)
    slice_stats = sorted(
        materialized.groupBy(SLICE).agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE] + 1 if slice_stats else 0)
    total = 0
    for slice_id, first_id, count in slice_stats:
        offsets[slice_id] = total - first_id
        total += count
    offset = F.get(typed_literal(offsets, "array<bigint>"), SLICE)
    return materialized.withColumn(name, F.col(name) + offset).drop(SLICE), total


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the ``by`` columns and ordered by ``order``, ascending with nulls first."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` and materialize it so that slice boundaries stay fixed for later steps."""
        sliced = df.repartitionByRange(*by, *order).withColumn(
            SLICE, F.spark_partition_id()
        )
        return cls(materialize(sliced), by, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def look_back(
        self,
        totals: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> "OrderedGroups":
        """Add aggregates over the preceding rows in each group, excluding the current row.

        Each entry in ``totals`` adds a running sum, or 0 if there are no preceding rows. Each
        entry in ``latest`` adds the last preceding non-null value.
        """
        totals, latest = totals or {}, latest or {}
        sort_key = F.struct(*self.order)
        per_slice = self.sliced.groupBy(SLICE, *self.by).agg(
            *[F.sum(value).alias(name) for name, value in totals.items()],
            *[
                F.max_by(value, F.when(F.isnotnull(value), sort_key)).alias(name)
                for name, value in latest.items()
            ],
        )
        preceding_slices = (
            Window.partitionBy(*self.by)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover = per_slice.select(
            SLICE,
            *self.by,
            F.struct(
                F.count("*").over(preceding_slices).alias("_slices"),
                *[F.sum(name).over(preceding_slices).alias(name) for name in totals],
                *[
                    F.last(name, ignorenulls=True).over(preceding_slices).alias(name)
                    for name in latest
                ],
            ).alias("_carried"),
        )
        # Only a slice's first group can start in an earlier slice, so this broadcasts at most one row per slice.
        carryover = F.broadcast(carryover.filter("_carried._slices > 0"))

        window = (
            Window.partitionBy(SLICE, *self.by)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        new_columns = {
            name: F.zeroifnull(F.sum(value).over(window))
            + F.zeroifnull(f"_carried.{name}")
            for name, value in totals.items()
        } | {
            name: F.coalesce(
                F.last(value, ignorenulls=True).over(window), f"_carried.{name}"
            )
            for name, value in latest.items()
        }
        joined = null_safe_join(self.sliced, carryover, [SLICE, *self.by], "left")
        return replace(self, sliced=joined.withColumns(new_columns).drop("_carried"))

    def runs(self, watched: Column, breaks: Column, label: Column) -> DataFrame:
        """Split each group into runs of consecutive rows (gaps and islands).

        A run starts at the group's first row and wherever ``breaks`` is true. ``breaks`` can reference
        ``previous.value``, the previous row's ``watched``. Adds ``previous``, ``starts_run``, ``run``
        (the ``label`` of the run's first row) and ``earlier_run`` (the previous row's ``run``).
        """
        lagged = self.look_back(latest={"previous": F.struct(watched.alias("value"))})
        flagged = replace(
            lagged,
            sliced=lagged.sliced.withColumn(
                "starts_run", F.isnull("previous") | breaks
            ),
        )
        start_label = F.when(F.col("starts_run"), label)
        labelled = flagged.look_back(latest={"earlier_run": start_label}).rows
        return labelled.withColumn("run", F.coalesce(start_label, "earlier_run"))


def with_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add each row's 1-based rank in its group by ascending ``order``. As in SQL ``RANK``, ties share a rank."""
    keyed = df.withColumn("_standing", F.struct(*order))
    tie_counts = keyed.groupBy(*by, "_standing").agg(F.count("*").alias("_tied"))
    running_counts = (
        OrderedGroups.of(tie_counts, by, ["_standing"])
        .look_back(totals={"_ahead": F.col("_tied")})
        .rows
    )
    ranks = running_counts.select(*by, "_standing", (F.col("_ahead") + 1).alias(name))
    return null_safe_join(keyed, ranks, [*by, "_standing"], "left").drop("_standing")


def as_of_join(
    left: DataFrame, history: DataFrame, by: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add to each ``left`` row the ``value`` of its group's latest history row at or before its ``time``.

    ``history`` must have one row per group and time. Both sides are unioned into one timeline,
    which avoids join fan-out.
    """
    valid_history = history.select(*by, time, value).dropna(subset=[*by, time])
    timeline = stack(
        [
            valid_history.withColumn("_asks", F.lit(False)),
            left.withColumn("_asks", F.lit(True)),
        ]
    )
    # Append the other left columns to the sort key so that rows with equal times can be split across slices.
    tiebreakers = [name for name in left.columns if name not in (*by, time)]
    groups = OrderedGroups.of(timeline, by, [time, "_asks", *tiebreakers])
    forward_filled = groups.look_back(
        latest={"_answer": F.when(~F.col("_asks"), F.struct(value))}
    ).rows
    return forward_filled.filter("_asks").select(*left.columns, f"_answer.{value}")
