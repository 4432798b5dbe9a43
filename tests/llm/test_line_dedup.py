"""Tests that the segment join removes the same lines as a brute-force pairwise comparison."""

import random
from itertools import product
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from feedmill.llm import frames, line_dedup
from feedmill.llm.edit_distance import (
    bigram_parities,
    common_prefix_length,
    within_edit_distance,
)
from feedmill.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.helpers import create_df, collect_rows, collect_sorted_tuples
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def test_banded_edit_distance_matches_full_matrix(spark):
    rng = random.Random(1)
    thresholds = [0, 1, 2, 3, 5]
    texts = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 5, 12, 80])))
        for _ in range(1500)
    ]
    pairs_df = create_df(
        spark,
        "one string, other string",
        [(text, apply_random_edits(rng, text, rng.randrange(8))) for text in texts],
    )
    left, right = F.col("one"), F.col("other")
    hamming_distance = F.bit_count(
        bigram_parities(left).bitwiseXOR(bigram_parities(right))
    )
    within_thresholds = F.array(
        *[within_edit_distance(left, right, threshold) for threshold in thresholds]
    )
    for row in collect_rows(
        pairs_df.withColumns(
            {"verdicts": within_thresholds, "flipped": hamming_distance}
        )
    ):
        distance = by_hand.edit_distance(row["one"], row["other"])
        assert row["verdicts"] == [
            distance <= threshold for threshold in thresholds
        ], row
        assert row["flipped"] <= 4 * distance


def test_common_prefix_length_respects_multibyte_character_boundaries(spark):
    texts = [
        "".join(chars)
        for length in range(3)
        for chars in product("aéè語話😀😁", repeat=length)
    ]
    pairs_df = create_df(spark, "one string, other string", list(product(texts, texts)))
    actual = collect_sorted_tuples(
        pairs_df.withColumn(
            "shared", common_prefix_length(F.col("one"), F.col("other"))
        )
    )
    assert all(
        prefix_length == len(commonprefix([left, right]))
        for left, right, prefix_length in actual
    )


@pytest.mark.parametrize(("max_edits", "at_scale"), [(0, False), (2, False), (3, True)])
def test_removed_lines_match_brute_force(
    spark, monkeypatch, settings, max_edits, at_scale
):
    if at_scale:
        monkeypatch.setattr(line_dedup, "LINES_PER_TASK", 3)
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(max_edits)
    originals = [
        generate_text(rng, 8, "de")[: rng.randint(8, 30)] for _ in range(20)
    ] + ["a" * 14, " " * 14]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
            for _ in range(5)
        )
        for _ in range(70)
    ]
    rows = list(
        zip([None, *rng.sample(range(-20, 500), 100)], texts + EDGE_CASE_TEXTS * 2)
    )
    actual = collect_rows(
        deduplicate_lines(
            with_clashing_columns(create_documents_df(spark, rows)),
            max_edits,
            min_length=12,
        )
    )
    assert {
        row["doc_id"]: row["removed_lines"] for row in actual
    } == by_hand.repeated_lines(rows, max_edits, 12)
    for row in actual:
        input_text = dict(rows)[row["doc_id"]]
        remaining_lines = [
            line
            for i, line in enumerate((input_text or "").split("\n"))
            if i not in row["removed_lines"]
        ]
        assert (row["text"], row["line"]) == (
            input_text and "\n".join(remaining_lines),
            "mine",
        )


def test_refined_blocking_keys_split_templated_lines_by_varying_field(spark):
    line_expr = "concat('Your order with the number ', md5(string(id div 2)), id % 2, ' has been sent to your address.')"
    columns = [
        "id as place",
        f"{line_expr} as line",
        "0L as parities",
        "0L as key",
        "true as indexed",
        "4000L as size",
    ]
    refined_df = line_dedup._refine_blocking_keys(
        spark.range(4000).selectExpr(*columns), max_edits=2
    )
    assert collect_sorted_tuples(
        refined_df.agg(F.max("size"), F.count_distinct("place"))
    ) == [(2, 4000)]


def test_handles_long_lines_duplicate_ids_and_emptied_documents(spark):
    long_line = generate_text(random.Random(5), 20_000)
    rows = [
        (1, long_line),
        (2, f"x{long_line[:-1]}\nown"),
        (3, "own\n \nown"),
        (4, "twice"),
        (4, "twice"),
        (5, None),
        (6, ""),
    ]
    rows += [(7, "shared\nleft"), (7, "shared\nright")]
    actual = collect_sorted_tuples(
        drop_repeated_lines(create_documents_df(spark, rows))
    )
    assert actual[:6] == [
        (1, long_line),
        (2, "own"),
        (4, "twice"),
        (4, "twice"),
        (5, None),
        (6, ""),
    ]
    assert sorted(line for _, text in actual[6:] for line in text.split("\n")) == [
        "left",
        "right",
        "shared",
    ]


def test_handles_empty_input(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).count() == 0
