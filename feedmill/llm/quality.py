"""Quality filters that compare each document with a reference distribution for its language.

Prose in a given language has similar character class and common word frequencies regardless of
topic. Markup, all-caps text, keyword lists and tables do not. Both histograms are compared with the
language reference by Jensen-Shannon distance, which ranges from 0 to 1. The combined share of all
common words is compared too, since it needs far fewer words to stand out from sampling noise.

Only built-in functions are used, and only partially aggregated counts are shuffled. Most of a
vocabulary is long, rare words, so those are counted in hash buckets. A bucket's count is an upper
bound for each of its words, so only buckets that could hold a top word are recounted word by word.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import bind, typed_literal
from feedmill.llm.frames import (
    materialize_lookup_table,
    null_to_empty,
    with_fields,
    split_on_whitespace,
)
from feedmill.operators.keyed import null_safe_join, collect_ordered_list, top_n_per_key
from feedmill.session import configure
from feedmill.sources.folders import Scratch

SYMBOL_PATTERN = "[#*$%&|<>]"
# Non-uppercase letters, which make up most prose, followed by the rarer character classes.
PLAIN_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:'\"()’“”«»、。，\\-", "!?¡¿！？")
N_CHAR_CLASSES = len(RARE_CHAR_CLASSES) + 3
# References are serialized with every task, so a language column with more distinct values is rejected.
MAX_LANGUAGES = 10_000
FEW_REPEATS = 32
# These two only affect performance. In most languages the most common words are this short, and each
# is several times as frequent as an average bucket of longer words.
SHORT_WORD_CHARS = 5
WORD_BUCKETS = 1024


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_class_distance: float = 0.25
    max_word_distance: float = 0.25
    # Below these lengths a histogram is unreliable, so its distance is not used to reject a document.
    min_chars_for_classes: int = 50
    min_words_for_common: int = 25
    # Small samples diverge from their source distribution by chance. Allow this multiple of that noise.
    chance_allowance: float = 2.0
    n_common_words: int = 12


def build_language_references(
    documents: DataFrame,
    n_common_words: int = QualityRules.n_common_words,
    language: str = "lang",
    text: str = "text",
) -> list[dict]:
    """Compute each language's most common words and its character class and word histograms from ``documents``.

    Rows with a null language are used only if no row has a language. The result is plain data, so
    references built from trusted text can be saved as JSON and applied to other corpora.
    """
    tokenized = documents.select(
        F.col(language).cast("string").alias("language"),
        split_on_whitespace(text).alias("words"),
    )
    with Scratch(configure(documents.sparkSession)) as scratch:
        counts = scratch.keep(_bucketed_counts(tokenized))
        class_sums = [F.sum(F.col("classes")[index]) for index in range(N_CHAR_CLASSES)]
        totals = counts.groupBy("language").agg(
            F.array(*class_sums).alias("classes"), F.sum("count").alias("n_words")
        )
        with_common = null_safe_join(
            totals, _most_common_words(counts, n_common_words), ["language"]
        )
        language_stats = with_common.orderBy("language").take(MAX_LANGUAGES + 1)
        if len(language_stats) > MAX_LANGUAGES:
            raise ValueError(
                f"{language} has over {MAX_LANGUAGES} values; is it really the language?"
            )
        language_stats = [
            row
            for row in language_stats
            if row.language is not None or len(language_stats) == 1
        ]
        top_words = {row.language: row.common for row in language_stats}
        # Buckets appear as the empty word, which wins ties, so a list without one needs no recount.
        if to_recount := [
            row.language
            for row in language_stats
            if any(word == "" for word, _ in row.common)
        ]:
            needs_recount = (
                F.isnull("language")
                if to_recount == [None]
                else F.col("language").isin(to_recount)
            )
            candidates = _candidate_counts(
                tokenized.filter(needs_recount),
                counts.filter(needs_recount),
                n_common_words,
                scratch,
            )
            top_words |= dict(_most_common_words(candidates, n_common_words).collect())

    def build_reference(
        language: str | None,
        class_counts: list[int],
        n_words: int,
        common: list[tuple[str, int]],
    ) -> dict:
        words, counts = zip(*common)
        return {
            "language": language,
            "class_shares": [count / sum(class_counts) for count in class_counts],
            "common_words": list(words),
            "word_shares": [
                count / n_words for count in [*counts, n_words - sum(counts)]
            ],
        }

    return [
        build_reference(row.language, row.classes, row.n_words, top_words[row.language])
        for row in language_stats
    ]


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[dict] | None = None,
    language: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    The metrics are ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, the non-blank lines
    that duplicate an earlier line; and ``n_repeat_words``, the words covered by a repeated window.
    ``base_failed`` flags documents that are too short or too repetitive. ``class_distance`` and
    ``word_distance`` are measured against ``reference_language``: the document's own language or,
    if that is null or has no reference, the nearest one. By default, ``references`` are built from
    ``documents``.

    Every row is assessed, including very long and duplicate rows. A null or empty text has zero
    words and null distances, and is rejected. With no references, only the base rules apply.
    Existing columns with the same names as the added ones are overwritten.
    """
    return with_fields(
        documents, _build_assessment(documents, rules, references, language, text)
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[dict] | None = None,
    language: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with the schema unchanged."""
    return documents.filter(
        _build_assessment(documents, rules, references, language, text)["kept"]
    )


def _bucketed_counts(tokenized: DataFrame) -> DataFrame:
    """Count each short ``word`` and each hash ``bucket`` of longer words, per language.

    A text's ``classes`` histogram is attributed to its first word only, so the rows sum to the language total.
    """
    with_classes = tokenized.withColumn(
        "classes", _char_class_counts(F.concat_ws("", "words"), F.size("words"))
    )
    # With a plain posexplode, Spark would infer a filter that tokenizes each text again.
    words = with_classes.select(
        "language", "classes", F.posexplode_outer("words").alias("pos", "word")
    )
    word = (
        F.when(F.length("word") <= SHORT_WORD_CHARS, F.col("word"))
        .otherwise("")
        .alias("word")
    )
    class_sums = [
        F.sum(F.when(F.col("pos") == 0, F.col("classes")[index]))
        for index in range(N_CHAR_CLASSES)
    ]
    grouped = words.filter(F.isnotnull("word")).groupBy(
        "language", word, _word_bucket().alias("bucket")
    )
    return grouped.agg(
        F.count("*").alias("count"), F.array(*class_sums).alias("classes")
    )


def _candidate_counts(
    tokenized: DataFrame, counts: DataFrame, n: int, scratch: Scratch
) -> DataFrame:
    """Return exact counts for short words and for words in buckets at least as frequent as the ``n``-th short word."""
    short_counts = counts.filter(F.col("word") != "").select(
        "language", "word", "count"
    )
    thresholds = _most_common_words(short_counts, n).select(
        "language", F.get("common", n - 1)["count"].alias("bar")
    )
    buckets = null_safe_join(
        counts.filter(F.col("word") == ""), thresholds, ["language"], "left"
    )
    frequent_buckets = buckets.filter(F.col("count") >= F.zeroifnull("bar")).select(
        "language", "bucket"
    )
    vocabulary = (
        tokenized.select("language", F.explode_outer("words").alias("word"))
        .groupBy("language", "word")
        .count()
    )
    # If the lookup is small enough to broadcast, Spark filters out the other words before aggregating.
    bucket_lookup = materialize_lookup_table(frequent_buckets, 128, scratch)
    long_counts = null_safe_join(
        vocabulary.withColumn("bucket", _word_bucket()),
        bucket_lookup,
        ["language", "bucket"],
        "left_semi",
    )
    return short_counts.unionByName(long_counts.drop("bucket"))


def _word_bucket() -> Column:
    """Return the hash bucket of a long ``word``, or -1 otherwise."""
    return F.when(
        F.length("word") > SHORT_WORD_CHARS, F.pmod(F.hash("word"), WORD_BUCKETS)
    ).otherwise(-1)


def _most_common_words(counts: DataFrame, n: int) -> DataFrame:
    """Collect each language's top ``n`` words and their counts into ``common``, breaking ties by word."""
    top_words = top_n_per_key(
        counts, ["language"], [F.desc("count"), "word"], n, "rank"
    )
    return top_words.groupBy("language").agg(
        collect_ordered_list(F.struct("word", "count"), "rank").alias("common")
    )


def _build_assessment(
    documents: DataFrame,
    rules: QualityRules,
    references: list[dict] | None,
    language: str,
    text: str,
) -> Column:
    if references is None:
        references = build_language_references(
            documents, rules.n_common_words, language, text
        )
    reference_schema = "language string, class_shares array<double>, common_words array<string>, word_shares array<double>"
    all_refs = typed_literal(references, f"array<struct<{reference_schema}>>")
    matching_refs = F.filter(
        all_refs,
        lambda reference: reference["language"] == F.col(language).cast("string"),
    )
    candidate_refs = F.when(F.size(matching_refs) > 0, matching_refs).otherwise(
        all_refs
    )
    full_text = null_to_empty(text)

    def compute_metrics(words: Column) -> Column:
        return bind(
            _char_class_counts(F.concat_ws("", words), F.size(words)),
            lambda class_counts: F.struct(
                F.size(words).cast("long").alias("n_words"),
                (_array_sum(class_counts) - F.size(words)).alias("word_chars"),
                _count_repeated_words(words, rules.repeat_window).alias(
                    "n_repeat_words"
                ),
                F.when(
                    F.size(words) > 0,
                    _nearest_reference_divergences(candidate_refs, words, class_counts),
                ).alias("nearest"),
            ),
        )

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        word_chars = metrics["word_chars"]
        nearest = metrics["nearest"]
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        is_class_outlier = nearest["classes"] > _max_divergence(
            rules, rules.max_class_distance, len(RARE_CHAR_CLASSES) + 2, n_words
        )
        is_word_outlier = nearest["words"] > _max_divergence(
            rules, rules.max_word_distance, rules.n_common_words, n_words
        )
        is_word_outlier |= nearest["share"] > _max_divergence(
            rules, rules.max_word_distance, 1, n_words
        )
        is_class_outlier &= word_chars >= rules.min_chars_for_classes
        is_word_outlier &= n_words >= rules.min_words_for_common
        return F.struct(
            n_words.alias("n_words"),
            word_chars.alias("word_chars"),
            _count_chars(full_text, SYMBOL_PATTERN).alias("n_symbols"),
            _count_duplicate_lines(full_text).alias("n_dup_lines"),
            metrics["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & ~F.coalesce(is_class_outlier | is_word_outlier, F.lit(False))
            ).alias("kept"),
            nearest["language"].alias("reference_language"),
            F.sqrt(nearest["classes"]).alias("class_distance"),
            F.sqrt(nearest["words"]).alias("word_distance"),
        )

    return bind(bind(split_on_whitespace(text), compute_metrics), apply_rules)


def _nearest_reference_divergences(
    references: Column, words: Column, class_counts: Column
) -> Column:
    """Return a document's divergences from the reference that minimizes class plus word divergence.

    ``share`` is the divergence over just two bins: common words and all other words.
    """

    def compare_to_reference(reference: Column) -> Column:
        common_words = reference["common_words"]
        word_counts = bind(
            F.filter(words, lambda word: F.array_contains(common_words, word)),
            lambda matches: F.array_append(
                F.transform(
                    common_words,
                    lambda word: F.size(matches)
                    - F.size(F.array_remove(matches, word)),
                ),
                F.size(words) - F.size(matches),
            ),
        )
        class_divergence = _jensen_shannon_divergence(
            class_counts, reference["class_shares"]
        )

        def compute_divergences(counts: Column) -> Column:
            n_other = F.element_at(counts, -1)
            ref_other_share = F.element_at(reference["word_shares"], -1)
            share_divergence = _jensen_shannon_divergence(
                F.array(F.size(words) - n_other, n_other),
                F.array(1 - ref_other_share, ref_other_share),
            )
            return F.array(
                class_divergence,
                _jensen_shannon_divergence(counts, reference["word_shares"]),
                share_divergence,
            )

        return bind(
            bind(word_counts, compute_divergences),
            lambda divergences: F.struct(
                (divergences[0] + divergences[1]).alias("sum"),
                reference["language"].alias("language"),
                divergences[0].alias("classes"),
                divergences[1].alias("words"),
                divergences[2].alias("share"),
            ),
        )

    return F.array_min(F.transform(references, compare_to_reference))


def _jensen_shannon_divergence(counts: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon divergence (the squared distance), in bits, between a histogram and ``shares``."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_divergence(histogram: Column, total: Column) -> Column:
        terms = F.zip_with(
            histogram,
            shares,
            lambda n, share: kl_term(n / total, share) + kl_term(share, n / total),
        )
        return F.greatest(
            F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) / 2, F.lit(0.0)
        )

    return bind(
        counts,
        lambda histogram: bind(
            _array_sum(histogram), lambda total: compute_divergence(histogram, total)
        ),
    )


def _max_divergence(
    rules: QualityRules, max_distance: float, degrees_of_freedom: int, n_words: Column
) -> Column:
    """Return the divergence threshold: ``max_distance`` squared plus a multiple of the expected sampling noise."""
    return max_distance**2 + rules.chance_allowance * degrees_of_freedom / (
        8 * math.log(2) * F.greatest(n_words, F.lit(1))
    )


def _char_class_counts(characters: Column, n_words: Column) -> Column:
    """Return the character class histogram of concatenated words: separators, plain letters, each rare class, other."""

    def strip_and_count(text: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(text))
        return bind(
            F.regexp_replace(text, patterns[0], ""),
            lambda rest: F.array_prepend(
                strip_and_count(rest, patterns[1:]), F.length(text) - F.length(rest)
            ),
        )

    # Count each class by stripping it, so later patterns scan less text. ASCII letters match faster on their own.
    class_patterns = [
        f"[a-z]+|[{PLAIN_LETTERS}]+",
        *[f"[{char_class}]+" for char_class in RARE_CHAR_CLASSES],
    ]
    return F.array_prepend(
        bind(characters, lambda text: strip_and_count(text, class_patterns)), n_words
    ).cast("array<long>")


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0))
    ).cast("long")


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return bind(
        non_blank_lines,
        lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    )


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by a repeated window. Sorting keeps the cost near linear in the text length."""
    starts = F.sequence(F.lit(0), F.size(words) - window_size)

    def find_repeated_starts(hashes: Column) -> Column:
        def locate_duplicates(duplicates: Column) -> Column:
            # Most texts repeat only a few windows, where a linear scan is faster than sorting all (hash, start) pairs.
            sorted_windows = F.sort_array(
                F.arrays_zip(hashes.alias("hash"), starts.alias("start"))
            )
            matching_starts = F.filter(
                starts, lambda start: F.array_contains(duplicates, hashes[start])
            )
            return F.when(F.size(duplicates) <= FEW_REPEATS, matching_starts).otherwise(
                bind(sorted_windows, locate_adjacent_duplicates)
            )

        def find_duplicate_hashes(sorted_hashes: Column) -> Column:
            return F.array_distinct(
                F.filter(
                    sorted_hashes,
                    lambda value, index: value == F.get(sorted_hashes, index - 1),
                )
            )

        duplicates = bind(F.sort_array(hashes), find_duplicate_hashes)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            bind(duplicates, locate_duplicates),
        )

    def locate_adjacent_duplicates(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_newly_covered(sorted_starts: Column) -> Column:
        return F.transform(
            sorted_starts,
            lambda start, index: F.least(
                start - F.get(sorted_starts, index - 1), F.lit(window_size)
            ),
        )

    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *[words[start + offset] for offset in range(window_size)]
        ),
    )
    return F.zeroifnull(
        F.when(
            F.size(words) > window_size,
            _array_sum(bind(bind(hashes, find_repeated_starts), count_newly_covered)),
        )
    )
