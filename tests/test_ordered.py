"""Tests that range-partitioned operators match window functions, even when a group spans multiple partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmill.operators.ordered import (
    SLICE,
    OrderedGroups,
    as_of_join,
    range_partition_and_sort,
    increasing_id,
    with_row_index,
    with_rank,
)
from tests.helpers import create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def events(spark):
    choice = Random(3).choice
    owners = ["hot"] * 12 + ["a", "z", None]
    times = [None, *range(40)]
    values = [None] * 8 + [1, 2]
    rows = [
        (choice(owners), choice(times), event_id, choice(values))
        for event_id in range(400)
    ]
    return create_df(spark, "owner string, time bigint, id bigint, value bigint", rows)


def test_skewed_group_is_split_across_partitions(events):
    sizes = [
        count
        for _, count in collect_sorted_tuples(
            OrderedGroups.of(events, ["owner"], ["id"]).sliced.groupBy(SLICE).count()
        )
    ]
    assert len(sizes) == 4 and max(sizes) < 150


def test_look_back_matches_window_functions(events):
    preceding_window = (
        Window.partitionBy("owner")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_col = F.when(F.col("id") % 200 == 1, F.col("id"))
    expected_df = events.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.last("value", ignorenulls=True).over(preceding_window),
        F.last(sparse_col, ignorenulls=True).over(preceding_window),
    )
    groups = OrderedGroups.of(events, ["owner"], ["time", "id"])
    actual = groups.look_back(
        totals={"total": F.col("value")},
        latest={"last": F.col("value"), "rare": sparse_col},
    )
    assert collect_sorted_tuples(actual.rows) == collect_sorted_tuples(expected_df)


def test_runs_span_partition_boundaries(spark):
    df = create_df(
        spark,
        "owner int, id int, value int",
        [(1, n, None if n < 70 else n // 95) for n in range(100)],
    )
    runs_df = OrderedGroups.of(df, ["owner"], ["id"]).runs(
        F.col("value"), ~F.equal_null("value", "previous.value"), F.col("id")
    )
    assert collect_sorted_tuples(runs_df.groupBy("run").count()) == [
        (0, 70),
        (70, 25),
        (95, 5),
    ]


def test_with_rank_matches_window_rank(events):
    expected_df = events.withColumn(
        "rank", F.rank().over(Window.partitionBy("owner").orderBy("time", "value"))
    )
    assert collect_sorted_tuples(
        with_rank(events, ["owner"], [F.col("time"), F.col("value")], "rank")
    ) == collect_sorted_tuples(expected_df)


def test_row_index_is_contiguous(events):
    indexed_df, count = with_row_index(events, [F.desc("id")], "position")
    assert count == 400 and collect_sorted_tuples(
        indexed_df.select("id", "position")
    ) == [(n, 399 - n) for n in range(400)]


def test_ids_increase_monotonically_in_sort_order(events):
    ids = [
        new_id
        for _, new_id in collect_sorted_tuples(
            range_partition_and_sort(events, ["id"]).select(
                "id", increasing_id(after=1000)
            )
        )
    ]
    assert ids == sorted(set(ids)) and ids[0] == 1001


def test_as_of_join_ignores_future_rows(spark):
    history_rows = [(1, 10, "a"), (1, 20, None), (None, 0, "x"), (1, None, "y")]
    history_df = create_df(spark, "owner int, time int, value string", history_rows)
    lookups = [(1, 9), (1, 10), (1, 19), (1, 25), (1, None), (2, 50), (None, 50)]
    lookups_df = create_df(
        spark,
        "id int, owner int, time int",
        [(n, *lookup) for n, lookup in enumerate(lookups)],
    )
    actual = collect_sorted_tuples(
        as_of_join(lookups_df, history_df, ["owner"], "time", "value")
    )
    assert [row[-1] for row in actual] == [None, "a", "a", None, None, None, None]
