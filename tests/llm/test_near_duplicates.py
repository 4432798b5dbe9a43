"""Tests that MinHash finds the same connected components as a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import arrays, frames, near_duplicates
from feedmill.llm.minhash import MinHash
from feedmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm import by_hand
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    mutate_words,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        numbered_words(start, start + 200, f"{pair_id}-")
        for pair_id in range(60)
        for start in (0, 200 - shared)
    ]
    signatures = arrays.to_byte_buffer(
        minhash.sketch(pa.array(texts)).field("signature")
    )[0]
    assert len(signatures) == len(texts) * bits * minhash.n_hashes // 8
    assert np.diag(minhash.estimate(signatures), 1)[::2].mean() == pytest.approx(
        shared / (400 - shared), abs=0.025
    )


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(20, 200)) for _ in range(25)]
    long_text = generate_text(rng, 50_000)
    texts = [
        mutate_words(rng, rng.choice(originals), rng.randrange(6)) for _ in range(150)
    ]
    # Add a transitive chain with dissimilar endpoints, then pairs at and just below 75% Jaccard similarity.
    texts += [numbered_words(start, start + 100, "c") for start in range(0, 150, 10)]
    texts += [
        numbered_words(0, 34, "e"),
        numbered_words(0, 44, "e"),
        numbered_words(0, 303, "u"),
        numbered_words(0, 404, "u"),
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b",
        "A  b",
        "b a",
        "É",
        "é",
        "la " * 5,
        "la " * 50,
    ]
    texts += [long_text, mutate_words(rng, long_text, 99)]
    rows = list(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], "under a used id"),
        (None, texts[2]),
        (None, "alone"),
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(collect_rows(result_df), by_hand.components(rows))


def test_tiling_large_group_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_NODES", 8)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(2)
    original = generate_text(rng, 120)
    rows = list(
        enumerate(
            [mutate_words(rng, original, rng.randint(1, 4)) for _ in range(90)]
            + [generate_text(rng, 50)] * 200
        )
    )
    assert_same_rows(
        collect_rows(find_near_duplicates(create_documents_df(spark, rows))),
        by_hand.components(rows),
    )


def test_skips_cross_tile_comparison_when_documents_only_share_a_passage(
    spark, monkeypatch
):
    node_counts = []
    original_fn = near_duplicates._tiles_across_slices

    def tiling_spy(members_df):
        node_counts.append(members_df.select("node").distinct().count())
        return original_fn(members_df)

    monkeypatch.setattr(near_duplicates, "SLICE_NODES", 8)
    monkeypatch.setattr(near_duplicates, "_tiles_across_slices", tiling_spy)
    rows = [
        (doc_id, f"{numbered_words(0, 100)} {numbered_words(0, 30, f'{doc_id}-')}")
        for doc_id in range(200)
    ]
    assert find_near_duplicates(create_documents_df(spark, rows)).filter(
        "kept"
    ).count() == len(rows)
    assert node_counts == [0]


def test_nodes_outside_largest_component_share_a_tile_with_every_member(spark):
    weight_expr = f"{near_duplicates.SLICE_SHINGLES // 5} as weight"
    members_df = spark.range(60).selectExpr(
        "0 as group", "id as node", "least(id, 20) as component", weight_expr
    )
    tiles_by_node = {}
    for node, tile, _ in collect_sorted_tuples(
        near_duplicates._tiles_across_slices(members_df)
    ):
        tiles_by_node.setdefault(node, set()).add(tile)
    assert all(
        tiles_by_node[singleton] & tiles_by_node[member]
        for singleton in range(20)
        for member in range(60)
    )


def test_keeps_one_unmodified_row_per_component(spark):
    text = numbered_words(0, 100)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (1, None),
        (2, None),
        (3, "tie"),
        (3, "TIE"),
    ]
    actual = collect_sorted_tuples(
        drop_near_duplicates(with_clashing_columns(create_documents_df(spark, rows)))
    )
    assert [row[0] for row in actual] == [1, 2, 3, 5]
    assert actual[-1] == (5, text, *["mine"] * len(CLASHING_COLUMNS))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
