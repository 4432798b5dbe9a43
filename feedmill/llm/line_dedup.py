"""Removing lines that repeat an earlier line exactly or within a few edits.

Cut into ``max_edits + 1`` segments, a line shares at least one of them with any line that is so
few edits away, at nearly the same place. Each different line is therefore indexed under its
segments and its length. It also probes the indexes of its own and the next shorter lengths with
the few substrings that could be such a segment (Li, Deng, Wang and Feng, "Pass-Join", 2011).

Everything is a built-in function. Copies of a line collapse before any key is shuffled, keys
travel without text, and only lines that meet another are fetched for comparison. That is a semi
join, which emits no pairs and stops at a line's first match. The lines of a very frequent key,
such as those of one template, are partitioned again by the part in which they differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import bind, integer_divide
from feedmill.llm.edit_distance import (
    bigram_parities,
    common_prefix_length,
    within_edit_distance,
)
from feedmill.llm.frames import (
    id_sort_key,
    join_on_expressions,
    materialize_lookup_table,
    temp_column_name,
)
from feedmill.operators.keyed import null_safe_join
from feedmill.session import configure
from feedmill.sources.folders import Scratch

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
# A key with more indexed lines than this is split, and what is then still larger is dealt out among tasks.
LINES_PER_TASK = 2048
MAX_TASKS_PER_KEY = 1024
# From so many indexed lines under one key, a cheap filter before the edit distance pays for itself.
HOT_KEY_THRESHOLD = 4
# In this encoding a segment is cut by its offset, without a walk over the characters before it.
FIXED_WIDTH, CHARACTER_BYTES = "UTF-32", 4


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 30,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove repeated lines from each ``text``, and add their numbers, from 0, as ``removed_lines``.

    Lines end at a line feed and are ordered by the integer ``key``, then by their number. A line goes
    if an earlier one of the input equals it, or if both have ``min_length`` code points and are at
    most ``max_edits`` apart. Blank lines stay.

    A null or empty text stays as it is. A null key comes last, and different texts under one key are
    ordered by their hash. Rows with the same key and text are one document, and get the same result.
    An input column ``removed_lines`` is replaced.
    """
    marked, removed = _mark_duplicate_lines(documents, max_edits, min_length, key, text)
    return marked.withColumns(
        {text: _remove_lines(text, removed), "removed_lines": F.col(removed)}
    ).drop(removed)


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 30,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """As ``deduplicate_lines``, but no column is added, and a document that loses all its words goes."""
    marked, removed = _mark_duplicate_lines(documents, max_edits, min_length, key, text)
    cleaned = marked.withColumn(text, _remove_lines(text, removed))
    return cleaned.filter(
        (F.size(removed) == 0) | F.col(text).rlike(NON_WHITESPACE_PATTERN)
    ).drop(removed)


def _mark_duplicate_lines(
    documents: DataFrame, max_edits: int, min_length: int, key: str, text: str
) -> tuple[DataFrame, str]:
    """The documents with one more column, whose name is returned, of the line numbers to remove."""
    if not 0 <= max_edits < min_length:
        raise ValueError(
            "min_length must exceed max_edits, so that no segment is empty"
        )
    identity = {"document": id_sort_key(key), "variant": F.xxhash64(text)}
    named = documents.select(
        *[value.alias(name) for name, value in identity.items()],
        F.col(text).alias("text"),
    )
    lines = named.select(
        *identity, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(F.col("line").rlike(NON_WHITESPACE_PATTERN)).select(
        "line",
        F.struct(*identity, "number").alias("place"),
        F.xxhash64("line").alias("high"),
        F.xxhash64(F.lit(0), "line").alias("low"),
    )

    with Scratch(configure(documents.sparkSession)) as scratch:
        keyed = lines.withColumn(
            "keys", _blocking_keys(F.col("line"), max_edits, min_length)
        )
        firsts = [
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("keys").alias("keys"),
        ]
        different = scratch.keep(keyed.groupBy("high", "low").agg(*firsts))

        repeated = materialize_lookup_table(
            different.filter("copies > 1").select("high", "low", "first"), 64, scratch
        )
        copies = (
            lines.drop("line")
            .join(repeated, ["high", "low"])
            .filter("place > first")
            .select("place")
        )
        # Another text under the same key lends its line of the same number too, which may be of any kind.
        eligible = (F.length("line") >= min_length) & F.col("line").rlike(
            NON_WHITESPACE_PATTERN
        )
        candidates = scratch.keep(
            _find_candidates(different, named, max_edits, scratch)
        ).filter(eligible)
        near = _find_near_duplicate_lines(candidates, max_edits, scratch)
        places = copies.union(near).select("place.*")
        removed = temp_column_name()
        by_document = places.groupBy(*identity).agg(
            F.sort_array(F.collect_set("number")).alias(removed)
        )
        by_document = materialize_lookup_table(by_document, 48 + 4 * F.size(removed))
    marked = join_on_expressions(documents, by_document, identity, "left")
    return marked.withColumn(removed, F.coalesce(removed, F.array())), removed


def _blocking_keys(line: Column, max_edits: int, min_length: int) -> Column:
    """The keys that a line probes. The first ``max_edits + 1`` are its own segments, which index it."""
    parts = max_edits + 1
    # Segment i can have moved by at most i places from the left end, and by max_edits - i from the right.
    probes = [
        (shorter_by, shift, part)
        for shorter_by in range(parts)
        for part in range(parts)
        for shift in range(-part, part + 1)
        if abs(shorter_by - shift) <= max_edits - part
    ]

    def key(wide: Column, shorter_by: int, shift: int, part: int) -> Column:
        indexed = (
            integer_divide(F.length(wide).cast("long"), CHARACTER_BYTES) - shorter_by
        )
        start, end = (
            integer_divide(indexed * edge, parts).cast("int")
            for edge in (part, part + 1)
        )
        segment = F.substring(
            wide, CHARACTER_BYTES * (start + shift) + 1, CHARACTER_BYTES * (end - start)
        )
        return F.xxhash64(indexed, F.lit(part), segment)

    def keys(wide: Column) -> Column:
        return F.when(
            F.length(wide) >= CHARACTER_BYTES * min_length,
            F.array(*[key(wide, *probe) for probe in probes]),
        )

    probes.sort(key=lambda probe: probe[:2] != (0, 0))
    return bind(F.encode(line, FIXED_WIDTH), keys)


def _find_candidates(
    different: DataFrame, named: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """The lines that share a key with another, one of the two being indexed under it, with those ``entries``."""
    entries = different.select(
        "first.document", "first.number", F.posexplode("keys").alias("slot", "key")
    )
    entries = entries.withColumn("indexed", F.col("slot") <= max_edits).drop("slot")
    # Where one line is indexed under a key, the two minima name it.
    sole = [
        F.min("document").alias("sole_document"),
        F.min("number").alias("sole_number"),
    ]
    index = (
        entries.filter("indexed").groupBy("key").agg(F.count("*").alias("size"), *sole)
    )
    hits = null_safe_join(entries, index, ["key"]).filter("size > 1 or not indexed")
    both = F.array(
        F.struct("document", "number", "indexed"),
        F.expr(
            "if(size = 1, struct(sole_document as document, sole_number as number, true as indexed), null)"
        ),
    )
    found = hits.select("key", "size", F.inline(F.array_compact(both)))

    entry = F.struct("key", "indexed", "size")
    by_line = found.groupBy("document", "number").agg(
        F.collect_set(entry).alias("entries")
    )
    by_document = by_line.groupBy("document").agg(
        F.collect_list(F.struct("number", "entries")).alias("wanted")
    )
    wanted = materialize_lookup_table(
        by_document,
        48 * (F.size("wanted") + F.size(F.flatten("wanted.entries"))),
        scratch,
    )

    def fetch(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda one: one.withField("line", F.get(lines, one["number"]))
        )

    fetched = named.join(wanted, "document").select(
        "document", "variant", F.inline(bind(F.split("text", "\n"), fetch))
    )
    fetched = fetched.select(
        F.struct("document", "variant", "number").alias("place"), "line", "entries"
    ).distinct()
    crowded = F.array_max("entries.size") >= HOT_KEY_THRESHOLD
    return fetched.withColumn(
        "parities", F.when(crowded, bigram_parities(F.col("line")))
    )


def _refine_blocking_keys(entries: DataFrame, max_edits: int) -> DataFrame:
    """Index and probe again, within each key, what is left of its lines without the ends that all of them share."""
    line = F.col("line")
    backwards = F.reverse("line")
    shortest = F.min(F.length("line"))
    head, tail = (
        common_prefix_length(F.min(text), F.max(text)) for text in (line, backwards)
    )
    ends = entries.groupBy("key").agg(
        head.alias("head"), F.least(tail, shortest - head).alias("tail")
    )
    middle = F.expr("substring(line, head + 1, length(line) - head - tail)")
    keys = F.posexplode(
        bind(middle, lambda text: _blocking_keys(text, max_edits, 0))
    ).alias("slot", "inner")
    inner = null_safe_join(entries, ends, ["key"]).select(
        "place", "line", "parities", "key", keys
    )
    inner = inner.withColumns(
        {"key": F.xxhash64("key", "inner"), "indexed": F.col("slot") <= max_edits}
    )
    sizes = inner.groupBy("key").agg(
        F.count_if("indexed").alias("size"), F.count("*").alias("n_entries")
    )
    return null_safe_join(
        inner, sizes.filter("size > 0 and n_entries > 1"), ["key"]
    ).select(*entries.columns)


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    entries = candidates.select("place", "line", "parities", F.inline("entries"))
    if not entries.filter(too_large := F.col("size") > LINES_PER_TASK).isEmpty():
        entries = entries.filter(~too_large).union(
            scratch.keep(_refine_blocking_keys(entries.filter(too_large), max_edits))
        )
    n_tasks = F.least(F.ceil(F.col("size") / LINES_PER_TASK), F.lit(MAX_TASKS_PER_KEY))
    later = entries.withColumn("task", F.pmod(F.xxhash64("place"), n_tasks)).alias(
        "later"
    )
    earlier = entries.withColumn(
        "task", F.explode(F.sequence(F.lit(0), n_tasks - 1))
    ).alias("earlier")
    plausible = F.expr(
        f"coalesce(bit_count(earlier.parities ^ later.parities), 0) <= {4 * max_edits}"
        " and (earlier.indexed or later.indexed) and earlier.place < later.place"
    )
    close = F.when(
        plausible,
        within_edit_distance(F.col("earlier.line"), F.col("later.line"), max_edits),
    )
    same_key = F.expr("earlier.key = later.key and earlier.task = later.task")
    return later.join(earlier, same_key & close, "left_semi").select("place")


def _remove_lines(text: str, removed: str) -> Column:
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return F.when(F.size(removed) > 0, bind(F.split(text, "\n"), rest)).otherwise(
        F.col(text)
    )
