"""Tests that shards are balanced by byte size and rebalancing moves little data."""

import random
from collections import Counter, defaultdict

import pytest

from feedmill.llm.sharding import SlotMap
from tests.helpers import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, with_clashing_columns


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(1)
    return create_documents_df(
        spark,
        [
            (doc_id, "same text" if doc_id % 3 == 0 else "é" * rng.randrange(300))
            for doc_id in range(6000)
        ],
    )


def assign_shards(slot_map, docs_df, version=None):
    return {
        row["doc_id"]: row for row in collect_rows(slot_map.assign(docs_df, version))
    }


def assert_balanced(assignments, n_shards):
    shard_sizes = Counter()
    for row in assignments.values():
        shard_sizes[row["shard"]] += len(row["text"].encode()) + 1
    assert set(shard_sizes) == set(range(n_shards))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_resharding_minimizes_data_movement(spark, records, out_dir):
    slot_map = SlotMap(spark, out_dir)
    assert [slot_map.rebalance(records, n_shards) for n_shards in (4, 4, 5, 3)] == [
        1,
        1,
        2,
        3,
    ]
    four_shards, five_shards, three_shards = (
        assign_shards(SlotMap(spark, out_dir), records, version)
        for version in (1, 2, 3)
    )
    for assignments, n_shards in [
        (four_shards, 4),
        (five_shards, 5),
        (three_shards, 3),
    ]:
        assert_balanced(assignments, n_shards)
    assert all(
        five_shards[doc_id]["shard"] in (four_shards[doc_id]["shard"], 4)
        for doc_id in four_shards
    )
    assert all(
        three_shards[doc_id]["shard"] == five_shards[doc_id]["shard"]
        for doc_id in five_shards
        if five_shards[doc_id]["shard"] < 3
    )
    assert all(
        four_shards[doc_id]["virtual_slot"] == three_shards[doc_id]["virtual_slot"]
        for doc_id in four_shards
    )


def test_rebalance_corrects_skew_from_new_data(spark, records, out_dir):
    slot_map = SlotMap(spark, out_dir)
    slot_map.rebalance(records.filter("doc_id < 20"), 4)
    before = assign_shards(slot_map, records)
    assert slot_map.rebalance(records, 4, tolerance=0.001) == 2
    after = assign_shards(slot_map, records)
    assert_balanced(after, 4)
    assert (
        sum(before[doc_id]["shard"] != after[doc_id]["shard"] for doc_id in before)
        < len(before) / 10
    )


def test_writes_edge_case_rows_with_contiguous_positions_per_shard(spark, out_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, text) for text in EDGE_CASE_TEXTS],
        *[(9, "tie")] * 3,
        (10, "x" * 10**6),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    slot_map = SlotMap(spark, f"{out_dir}/map", n_slots=16)
    slot_map.rebalance(docs_df, 3)
    slot_map.write(docs_df, f"{out_dir}/shards")
    positions_by_shard = defaultdict(list)
    for row in collect_rows(spark.read.parquet(f"{out_dir}/shards")):
        positions_by_shard[row["shard"]].append(row["position"])
    assert sum(map(len, positions_by_shard.values())) == len(rows)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_empty_input_yields_uniform_map_with_fixed_slot_count(spark, out_dir):
    slot_map = SlotMap(spark, out_dir, n_slots=12)
    slot_map.rebalance(create_documents_df(spark, []), 3)
    assert Counter(slot_map.shards()) == {0: 4, 1: 4, 2: 4}
    assert slot_map.assign(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="12 slots"):
        SlotMap(spark, out_dir, n_slots=24).shards()
