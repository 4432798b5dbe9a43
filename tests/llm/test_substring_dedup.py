"""Tests that block-anchor deduplication removes the same words as a brute-force window scan."""

import random

import pytest

from feedmill.llm import substring_dedup
from feedmill.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(13, 1 << 30), (13, 60_000), (4, 60_000), (1, 200_000)]
)
def test_removed_words_match_brute_force(spark, monkeypatch, window, shard_bytes):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", shard_bytes)
    rng = random.Random(window)
    shared_words = generate_text(rng, 120).split()
    long_text = generate_text(rng, 40_000)

    def generate_doc() -> str:
        start = rng.randrange(100)
        parts = [
            generate_text(rng, rng.randrange(9)),
            *shared_words[start : start + rng.randint(10, 16)],
        ]
        return rng.choice(" \n\t").join(
            [*parts, *rng.choices("ab", k=rng.randrange(25))]
        )

    rows = [(doc_id, generate_doc()) for doc_id in rng.sample(range(-50, 500), 150)]
    rows += [
        (None, generate_doc()),
        (None, generate_doc()),
        rows[0],
        (rows[1][0], generate_doc()),
        (600, long_text),
        (601, f"x {long_text}"),
    ]
    rows += [(700 + n, "la " * n) for n in range(30)] + list(
        enumerate(EDGE_CASE_TEXTS * 2, 800)
    )
    actual = collect_rows(
        remove_repeated_passages(
            with_clashing_columns(create_documents_df(spark, rows)), window
        )
    )
    assert all(
        row["n_words"] - row["n_removed"] == len(by_hand.split_words(row["text"]))
        for row in actual
    )
    assert_same_rows(
        [
            {"row": [row["doc_id"], row["n_words"], by_hand.split_words(row["text"])]}
            for row in actual
        ],
        [{"row": list(row)} for row in by_hand.remove_repeated_spans(rows, window)],
    )


def test_reports_source_of_repeats_and_preserves_whitespace(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a b c d"),
            (2, "x y z"),
            (3, " p\n\na b  c d\tq\nx y z "),
            (4, None),
            (5, "a b"),
        ],
    )
    actual = collect_sorted_tuples(remove_repeated_passages(docs_df, window=3))
    expected_repeats = [
        {"start": 1, "end": 5, "source_id": 1},
        {"start": 6, "end": 9, "source_id": 2},
    ]
    assert actual[2:] == [
        (3, " p\n\nq\n", 9, 7, expected_repeats),
        (4, None, 0, 0, []),
        (5, "a b", 2, 0, []),
    ]


def test_texts_are_shuffled_once(spark):
    result_df = remove_repeated_passages(
        create_documents_df(spark, [(1, "a b c"), (2, "a b c")]), window=3
    )
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
    assert collect_sorted_tuples(
        remove_repeated_passages(create_documents_df(spark, [(1, None)]))
    ) == [(1, None, 0, 0, [])]
