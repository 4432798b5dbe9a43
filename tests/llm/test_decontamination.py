"""Tests that suffix array search finds the same benchmark passages as a brute-force window scan."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedmill.llm import decontamination
from feedmill.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from feedmill.llm.suffix_array import STOP_TOKEN, SuffixArray
from tests.helpers import create_df, collect_rows, collect_sorted_tuples
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

WORDS = st.lists(st.integers(STOP_TOKEN, 3), max_size=40).map(
    lambda words: [*words, STOP_TOKEN]
)


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


@given(WORDS, WORDS, st.sampled_from([1, 2, 3, 40]))
def test_search_finds_all_matches_except_long_nested_ones(words, queries, all_up_to):
    index = SuffixArray(np.array(words))
    actual = {
        (query_pos, length, index_pos)
        for length, *columns in index.search(np.array(queries), all_up_to)
        for query_pos, low, high in zip(*columns)
        for index_pos in index.order[low:high]
    }
    all_matches = {
        (query_pos, length, index_pos)
        for query_pos in range(len(queries))
        for length in range(1, queries.index(STOP_TOKEN, query_pos) - query_pos + 1)
        for index_pos in range(len(words))
        if words[index_pos : index_pos + length]
        == queries[query_pos : query_pos + length]
    }
    nested_matches = {
        (query_pos + 1, length - 1, index_pos + 1)
        for query_pos, length, index_pos in all_matches
        if length - 1 > all_up_to
    }
    assert all_matches - nested_matches <= actual <= all_matches


def test_search_cost_is_linear_for_identical_text():
    words = np.append(np.random.default_rng(1).integers(1, 50, 3000), STOP_TOKEN)
    steps = list(SuffixArray(words).search(words, all_up_to=13))
    assert steps[-1].length == 3000
    assert sum(len(step.phrases) for step in steps) <= 14 * 3000


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_contamination_matches_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 3000)
    rng = random.Random(1)
    long_texts = [generate_text(rng, 40) for _ in range(3)]
    items = [
        *enumerate(long_texts),
        (0, long_texts[0]),
        (None, long_texts[1]),
        *enumerate(["Two, WORDS", "la " * 30, None, "?"], 10),
    ]
    fragments = [
        " ".join(text.split()[start:end])
        for text in long_texts
        for start, end in [(0, 12), (5, 18), (9, 49)]
    ]
    fragments += ["two-words!", "two", "la " * 12, "LA! " * 50]
    texts = [
        " ".join([generate_text(rng, rng.randrange(30)), *rng.sample(fragments, 2)])
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        f"{generate_text(rng, 60_000)} {long_texts[2]}",
    ]

    actual = collect_rows(
        find_contamination(
            create_documents_df(spark, [(None, text) for text in texts]),
            create_benchmark_df(spark, items),
        )
    )
    assert len(actual) == len(texts)
    for row, (n_words, n_hit, item_ids) in zip(
        actual, by_hand.overlaps([row["text"] for row in actual], items)
    ):
        assert (row["n_words"], row["n_hit"], len(row["item_ids"])) == (
            n_words,
            n_hit,
            len(item_ids),
        )
        assert set(row["item_ids"]) == item_ids
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


def test_reports_maximal_matches_with_offsets(spark):
    benchmark_df = create_benchmark_df(
        spark, [(7, "a b c d e f"), (8, "x y z"), (9, "unseen")]
    )
    docs_df = create_documents_df(spark, [(1, "q b c d e q a b c"), (2, "q q y z")])
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(find_contamination(docs_df, benchmark_df, window=3))
    }
    assert rows_by_id[1]["matches"] == [
        {"start": 1, "length": 4},
        {"start": 6, "length": 3},
    ]
    assert (rows_by_id[1]["longest_match"], rows_by_id[2]["longest_match"]) == (4, 0)
    assert collect_sorted_tuples(longest_matches(docs_df, benchmark_df)) == [
        (7, 4, 1, 1, 1),
        (8, 2, 1, 2, 2),
    ]


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [(1, "hit" + " w" * 19), (2, "hit" + " w" * 20), (3, None)]
        )
    )
    benchmark_df = create_benchmark_df(spark, [(1, "hit")])
    assert (
        collect_sorted_tuples(decontaminate(docs_df, benchmark_df))
        == collect_sorted_tuples(docs_df)[1:]
    )
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df).select("n_words")
    ) == [(0,), (20,), (21,)]


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
