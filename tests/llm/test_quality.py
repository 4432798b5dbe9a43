"""Tests that quality metrics match their definitions and filtering keeps prose but drops per-language outliers."""

import math
import random
from collections import Counter
from unittest.mock import patch

import pytest

from feedmill.llm.quality import (
    assess_quality,
    drop_low_quality,
    build_language_references,
)
from feedmill.sources.folders import Scratch
from tests.helpers import create_df, collect_rows, collect_sorted_tuples
from tests.llm import by_hand
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(1)
    return [
        (None, generate_text(rng, rng.randint(10, 400), language), language)
        for language in ["en", "de"] * 40
    ]


@pytest.fixture(scope="module")
def references(spark, clean):
    return build_language_references(
        create_df(spark, SCHEMA, [*clean, (1, "no language", None)]), n_common_words=10
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "#é ", "\n", " \t", "a b\n"], k=size))
        for size in range(0, 120, 3)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_text(rng, 50_000) + " la" * 30_000,
        f"{generate_text(rng, 99)} " * 3,
    ]
    actual = collect_rows(
        assess_quality(
            create_df(spark, SCHEMA, [(None, text, None) for text in texts * 2])
        )
    )
    assert len(actual) == 2 * len(texts)
    for row in actual:
        assert row | by_hand.quality_measures(row["text"]) == row
        assert not (row["base_failed"] and row["kept"])
        assert (row["word_distance"] is None) == (row["n_words"] == 0)


def test_references_contain_most_frequent_words_per_language(references):
    assert {ref["language"]: set(ref["common_words"]) for ref in references} == {
        k: set(v) for k, v in COMMON_WORDS.items()
    }
    assert all(
        sum(ref[field]) == pytest.approx(1)
        for ref in references
        for field in ("class_shares", "word_shares")
    )


@pytest.mark.parametrize(
    "languages", [("short", "long", "tied", "few", "flat", "odd"), (None,)]
)
def test_reference_frequencies_are_exact_regardless_of_word_length(spark, languages):
    # Synthetic word lists. Every row is duplicated, and some rows have no words.
    rare_words = " ".join(f"rareword{i}" for i in range(3000))
    texts = {
        "short": [rare_words, "a bb ccc " * 50],
        "long": [rare_words, "a bb ccc " * 50, "Lengthy " * 60],
        "tied": ["b c d aaaaaaaa"],
        "few": ["onlyoneword"],
        "flat": [rare_words],
        "odd": EDGE_CASE_TEXTS,
        None: [rare_words, "a bb " * 50, "Lengthy " * 40],
    }
    rows = [
        (1, text, language)
        for language in [*languages, None]
        for text in [*texts[language], None, " "]
    ] * 2
    actual = build_language_references(
        create_df(spark, SCHEMA, [*rows, (2, "", "wordless")]), n_common_words=3
    )
    assert [ref["language"] for ref in actual] == sorted(languages)
    for ref in actual:
        counts = Counter(
            word.decode()
            for text in texts[ref["language"]]
            for word in (text or "").encode().split()
        )
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:3]
        assert ref["common_words"] == top_words
        assert ref["word_shares"][:-1] == [
            counts[word] / counts.total() for word in top_words
        ]


def test_character_class_shares_count_each_row_once(spark):
    rows = [
        (1, text, "en") for text in ["a Éb, a 12 #!"] * 2 + ["Lengthy a", None, "\n"]
    ] + [(2, "X", None)]
    [reference] = build_language_references(create_df(spark, SCHEMA, rows))
    assert reference["class_shares"] == [
        count / 38 for count in [12, 13, 3, 4, 2, 2, 2]
    ]


@pytest.mark.parametrize("common", ["a", "lengthy"])
def test_rare_long_words_are_not_materialized_individually(spark, common):
    docs_df = spark.range(50_000).selectExpr(
        f"'{common} of the to rareword' || id as text", "'en' as lang"
    )
    original_keep, row_counts = Scratch.keep, []

    def keep_spy(scratch, df):
        row_counts.append((materialized_df := original_keep(scratch, df)).count())
        return materialized_df

    with patch.object(Scratch, "keep", keep_spy):
        [reference] = build_language_references(docs_df, n_common_words=3)
    assert (
        reference["common_words"] == [common, "of", "the"] and sum(row_counts) < 2_000
    )


def test_distances_match_jensen_shannon_formula(spark):
    def js_distance(counts, shares):
        pairs = [(count / sum(counts), share) for count, share in zip(counts, shares)]
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2
        )

    class_shares = [0.2, 0.6, 0.1, 0.0, 0.1, 0.0, 0.0]
    word_shares = [0.2, 0.1, 0.7]
    reference = {
        "language": "en",
        "class_shares": class_shares,
        "common_words": ["a", "of"],
        "word_shares": word_shares,
    }
    [row] = collect_rows(
        assess_quality(
            create_df(spark, SCHEMA, [(1, "a Éb, a 12 #!", "en")]),
            references=[reference],
        )
    )
    assert row["class_distance"] == pytest.approx(
        js_distance([5, 3, 1, 2, 1, 1, 1], class_shares)
    )
    assert row["word_distance"] == pytest.approx(js_distance([2, 0, 3], word_shares))


def test_keeps_prose_and_drops_language_outliers(spark, clean, references):
    rng = random.Random(3)
    words = generate_text(rng, 300).split()
    # Deliberately low-quality texts: all caps, markup, a keyword list, numeric data and the wrong language.
    outliers = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 5),
    ]
    outliers += [
        " ".join(str(rng.random()) for _ in words),
        generate_text(rng, 300, "de"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, SCHEMA, clean + [(1, text, "en") for text in outliers])
    )
    assert collect_sorted_tuples(
        drop_low_quality(docs_df, references=references)
    ) == collect_sorted_tuples(docs_df.filter("doc_id is null"))


def test_short_texts_skip_histogram_checks(spark, references):
    docs_df = create_df(
        spark,
        SCHEMA,
        [(1, "A B C D E F G H I J", "en"), (2, "A B C D E F G H I", "en")],
    )
    assert collect_sorted_tuples(
        assess_quality(docs_df, references=references).select("doc_id", "kept")
    ) == [(1, True), (2, False)]


def test_rejects_texts_of_at_least_25_words_without_common_words(spark, references):
    common_words = [*COMMON_WORDS["en"], "for", "with"]
    english_reference = next(ref for ref in references if ref["language"] == "en")
    reference = english_reference | {
        "common_words": common_words,
        "word_shares": [0.015] * 12 + [0.82],
    }
    # Synthetic keyword lists, plus the same lists with every sixth word replaced by a common word.
    keywords = [
        word
        for word in generate_text(random.Random(5), 300).split()
        if word not in common_words
    ]
    mixed_words = [
        word if i % 6 else common_words[i // 6 % 12] for i, word in enumerate(keywords)
    ]
    sizes = [24, 25, 50, 120]
    rows = [
        (doc_id, " ".join(words[:size]), "en")
        for doc_id, words in enumerate([keywords, mixed_words])
        for size in sizes
    ]
    result_df = assess_quality(create_df(spark, SCHEMA, rows), references=[reference])
    assert collect_sorted_tuples(
        result_df.filter("not kept").select("doc_id", "n_words")
    ) == [(0, 25), (0, 50), (0, 120)]


def test_unknown_language_falls_back_to_nearest_reference(spark, references):
    text = generate_text(random.Random(4), 200, "de")
    docs_df = with_clashing_columns(
        create_df(spark, SCHEMA, [(1, text, None), (2, text, "xx")])
    )
    result_df = assess_quality(docs_df, references=references)
    assert (
        collect_sorted_tuples(result_df.select("reference_language", "kept"))
        == [("de", True)] * 2
    )
    assert drop_low_quality(docs_df, references=[]).count() == 2


def test_handles_empty_input(spark):
    assert assess_quality(create_df(spark, SCHEMA, [])).count() == 0
