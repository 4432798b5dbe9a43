"""Finding personal data by rules, and by the wording that is learned to surround it.

Four rules find e-mail addresses, IP addresses, card numbers and phone numbers. These, and any
known values, are the seeds. The one or two words before or after a seed are a pattern, such as
"call me on" or "is my card". Patterns and the identifiers that they surround form a graph, over
which confidence is passed back and forth: a pattern is trusted if it surrounds several trusted
identifiers of one kind and seldom anything else, and an identifier if a trusted pattern surrounds
it. That finds what no rule describes, such as a phone number without its country code.

Everything is a built-in function, and each count is summed in the tasks before it is shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import bind, fingerprint
from feedmill.llm.frames import (
    join_on_expressions,
    materialize_lookup_table,
    null_to_empty,
    temp_column_name,
    with_column_once,
)
from feedmill.operators.iteration import IterationCheckpointer
from feedmill.operators.keyed import null_safe_join, stack
from feedmill.session import configure
from feedmill.sources.folders import Scratch

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, confidence: double, by_rule: boolean>>"


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn(digit: Column, from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn)
    return _count_digits(value).between(13, 19) & (
        F.aggregate(terms, F.lit(0), lambda sum_, term: sum_ + term) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return _count_digits(value).between(9, 15)


def _count_digits(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]"))


# Each kind's pattern and the test that a match must pass. The look-behinds and possessive repeats
# change no match; they keep the search linear, and its stack flat, on a long run of letters or digits.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}

# What could be an identifier: six or more characters of grouped digits, or of a token with a digit or an @.
IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9._%+@/-])(?:"
    r"\+?\(?[0-9][ ().0-9-]{4,}[0-9](?![._%+/-]?[A-Za-z0-9@])"
    r"|(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9][A-Za-z0-9._%+@/-]{4,}[A-Za-z0-9])"
)
# A text without any of these characters holds no match of a rule and no identifier.
PREFILTER_PATTERN = "[0-9@]"
# Confidences that still change after so many passes over the graph are taken never to settle.
MAX_PASSES = 1000


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    rounds: int | None = None,
    text: str = "text",
) -> DataFrame:
    """Add to each document its ``spans`` of personal data, ordered by kind, as in ``RULES``, and start.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``confidence``, and
    ``by_rule``. Matches of a rule always stay. The others are all mentions of the values that
    ``discover_identifiers`` returns.

    Every row gets the spans of its whole text, whatever its other columns and however often it is
    repeated. A null or empty text has none. An input column ``spans`` is replaced.
    """
    with Scratch(configure(documents.sparkSession)) as scratch:
        mentions = scratch.keep(_extract_mentions(documents, text))
        learned = _bootstrap_identifiers(
            documents, text, mentions, seeds, min_confidence, rounds, scratch
        ).filter("not by_rule")
        span = F.struct("kind", "start", "end", "confidence", "by_rule")
        by_text = (
            null_safe_join(mentions, learned, ["value"])
            .groupBy("digest")
            .agg(F.collect_set(span).alias("added"))
        )
        added = temp_column_name()
        by_text = materialize_lookup_table(
            by_text, 64 + 64 * F.size("added")
        ).withColumnRenamed("added", added)

    # The rules and the digest come before the join, so that a caller who drops the text does not shuffle it.
    ruled = temp_column_name()
    matches = F.when(F.col(text).rlike(PREFILTER_PATTERN), find_rule_spans(F.col(text)))
    rows = with_column_once(
        documents,
        ruled,
        F.struct(fingerprint(text).alias("digest"), matches.alias("spans")),
    )
    rows = join_on_expressions(
        rows, by_text, {"digest": F.col(ruled)["digest"]}, "left"
    )
    spans = F.flatten(F.array_compact(F.array(F.col(ruled)["spans"], F.col(added))))
    return rows.withColumn("spans", _sort_spans(spans)).drop(ruled, added)


def discover_identifiers(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    rounds: int | None = None,
    text: str = "text",
) -> DataFrame:
    """Each ``value`` in the documents that is taken for personal data: its ``kind``, ``confidence`` and ``by_rule``.

    ``seeds`` (``kind``, ``value``) add known values, also of new kinds; rows with a null are ignored.
    A pattern's confidence in a kind is the share of its occurrences in the corpus that surround an
    identifier, times ``s / (t + 1)``, where ``s`` sums the confidence of its different identifiers of
    that kind and ``t`` of any kind. At the default ``min_confidence`` that takes three of them. Of equally
    likely kinds the last by name wins.

    Each pass reaches one pattern further from the seeds. Passes go on until nothing changes, unless
    ``rounds`` asks for fewer. Without it, a ``RuntimeError`` is raised if ``MAX_PASSES`` are not enough.
    """
    with Scratch(configure(documents.sparkSession)) as scratch:
        mentions = scratch.keep(_extract_mentions(documents, text))
        found = _bootstrap_identifiers(
            documents, text, mentions, seeds, min_confidence, rounds, scratch
        )
        return Scratch(documents.sparkSession).keep(found)


def find_rule_spans(text: Column) -> Column:
    """The spans of the leftmost matches of each rule that pass its test. A failed match is not tried again."""

    def spans_of(kind: str) -> Column:
        pattern, passes = RULES[kind]
        valid = F.filter(
            _locate_matches(null_to_empty(text), pattern),
            lambda match: passes(match["value"]),
        )
        spans = F.transform(
            valid,
            lambda m: F.struct(
                F.lit(kind), m["start"], m["end"], F.lit(1.0), F.lit(True)
            ),
        )
        return spans.cast(SPANS_SCHEMA)

    return F.concat(*map(spans_of, RULES))


def _bootstrap_identifiers(
    documents: DataFrame,
    text: str,
    mentions: DataFrame,
    seeds: DataFrame | None,
    min_confidence: float,
    rounds: int | None,
    scratch: Scratch,
) -> DataFrame:
    edges = scratch.keep(
        _build_pattern_graph(documents, text, mentions, min_confidence, scratch)
    )
    known = trusted = scratch.keep(_build_seeds(mentions, seeds))
    if edges.isEmpty():
        return known
    iteration = IterationCheckpointer(documents.sparkSession)
    before = None
    # Decimals add up alike in any order, so equal states always measure the same.
    total = F.round(F.sum(F.col("confidence").cast("decimal(18, 9)")), 6)
    for _ in range(MAX_PASSES if rounds is None else rounds):
        linked = null_safe_join(edges, known, ["value"])
        votes = linked.groupBy("pattern", "purity", "kind").agg(
            F.sum("confidence").alias("s")
        )
        patterns = votes.groupBy("pattern").agg(
            F.max(F.struct("s", "kind"))["kind"].alias("kind"),
            (F.max("purity") * F.max("s") / (F.sum("s") + 1)).alias("confidence"),
        )
        reached = null_safe_join(
            edges, patterns.filter(F.col("confidence") >= min_confidence), ["pattern"]
        )
        reached = reached.select(
            "value", "kind", F.round("confidence", 9).alias("confidence")
        )
        known, measured = iteration.step(
            _select_most_likely_kind(stack([trusted, reached])), total=total
        )
        if measured == before:
            return known
        before = measured
    if rounds is None:
        raise RuntimeError(
            f"the identifiers and their confidences have not settled after {MAX_PASSES} passes"
        )
    return known


def _build_seeds(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    values = mentions.select("value").distinct()
    value = F.col("value")
    tests = [
        F.when(value.rlike(f"^(?:{rule})$"), F.when(test(value), kind))
        for kind, (rule, test) in RULES.items()
    ]
    found = [
        values.select(
            "value", F.coalesce(*tests).alias("kind"), F.lit(True).alias("by_rule")
        )
    ]
    if seeds is not None:
        found.append(
            values.join(
                seeds.selectExpr("string(value) as value", "string(kind) as kind"),
                "value",
            )
        )
    return _select_most_likely_kind(
        stack(found).filter("kind is not null").withColumn("confidence", F.lit(1.0))
    )


def _select_most_likely_kind(candidates: DataFrame) -> DataFrame:
    best = F.max(
        F.struct(
            F.coalesce("by_rule", F.lit(False)).alias("by_rule"), "confidence", "kind"
        )
    )
    return candidates.groupBy("value").agg(
        *[best[name].alias(name) for name in ("kind", "confidence", "by_rule")]
    )


def _build_pattern_graph(
    documents: DataFrame,
    text: str,
    mentions: DataFrame,
    min_confidence: float,
    scratch: Scratch,
) -> DataFrame:
    """The links between a ``pattern``, with its ``purity``, and a ``value``.

    Left out are only patterns that could not reach ``min_confidence`` even if all their values were seeds.
    """
    around = mentions.select("value", F.inline("contexts")).filter("phrase is not null")
    links = scratch.keep(around.groupBy("side", "phrase", "value").count())
    patterns = links.groupBy("side", "phrase").agg(
        F.sum("count").alias("n_mentions"), F.count("*").alias("n_values")
    )
    patterns = materialize_lookup_table(
        patterns.filter(F.expr("n_values / (n_values + 1)") >= min_confidence),
        40,
        scratch,
    )

    whole = F.col(text)
    between = F.when(
        whole.rlike(PREFILTER_PATTERN), F.split(whole, IDENTIFIER_PATTERN)
    ).otherwise(F.array(null_to_empty(whole)))
    words = documents.select(F.explode(between).alias("between")).select(
        _alphabetic_words(F.col("between")).alias("words")
    )
    pairs = words.select(
        F.inline(F.arrays_zip("words", F.slice("words", 2, F.size("words")))).alias(
            "word", "next"
        )
    )
    phrases = pairs.select(
        F.explode(
            F.array(
                _hash_phrase(F.col("word")), _hash_phrase(F.col("word"), F.col("next"))
            )
        )
    )
    occurrences = (
        phrases.toDF("phrase")
        .join(patterns, "phrase", "left_semi")
        .groupBy("phrase")
        .count()
    )

    rated = patterns.join(occurrences, "phrase").selectExpr(
        "side", "phrase", "n_mentions / count as purity"
    )
    pure = links.join(
        rated.filter(F.col("purity") >= min_confidence), ["side", "phrase"]
    )
    return pure.select(F.xxhash64("side", "phrase").alias("pattern"), "purity", "value")


def _extract_mentions(documents: DataFrame, text: str) -> DataFrame:
    """Each possible identifier, with the ``digest`` of its text, its place there and its four ``contexts``."""
    texts = documents.select(F.col(text).alias("text")).filter(
        F.col("text").rlike(PREFILTER_PATTERN)
    )
    texts = texts.select(fingerprint("text").alias("digest"), "text")
    found = texts.select(
        "digest", F.inline(_locate_matches(F.col("text"), IDENTIFIER_PATTERN))
    )
    found = found.withColumns(
        {side: _alphabetic_words(F.col(side)) for side in ("before", "after")}
    )

    def context(side: str, *places: int) -> Column:
        words = [F.try_element_at(side, F.lit(place)) for place in places]
        return F.struct(F.lit(side).alias("side"), _hash_phrase(*words).alias("phrase"))

    contexts = [
        context("before", -1),
        context("before", -2, -1),
        context("after", 1),
        context("after", 1, 2),
    ]
    return found.select(
        "digest", "start", "end", "value", F.array(*contexts).alias("contexts")
    )


def _alphabetic_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"\P{L}+"), "")


def _hash_phrase(*words: Column) -> Column:
    """A hash of consecutive words; null if the text ends before the first or the last."""
    return F.when(words[0].isNotNull() & words[-1].isNotNull(), F.xxhash64(*words))


def _locate_matches(text: Column, pattern: str) -> Column:
    """Each match's ``value``, ``start`` and ``end``, and the text ``before`` and ``after`` it up to the next match."""

    def place(values: Column, gaps: Column) -> Column:
        def describe(end: Column, index: Column) -> Column:
            return F.struct(
                values[index].alias("value"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        strides = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(bind(strides, _prefix_sums), describe)

    def place_any(values: Column) -> Column:
        return bind(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: place(values, gaps),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), place_any)


def _prefix_sums(numbers: Column) -> Column:
    """Sums by doubling, since appending to an array would copy it for every match of a long text."""

    def add_from_behind(sums: Column, step: Column) -> Column:
        behind = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums,
            lambda sum_, index: sum_
            + F.coalesce(F.get(sums, index - behind), F.lit(0)),
        )

    steps = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
    return F.aggregate(steps, numbers, add_from_behind)


def _sort_spans(spans: Column) -> Column:
    def keyed(span: Column) -> Column:
        listed = F.array_position(F.lit(list(RULES)), span["kind"])
        return F.struct(listed == 0, listed, span.alias("span"))

    return F.sort_array(F.transform(spans, keyed))["span"]
