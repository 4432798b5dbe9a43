"""Benchmark contamination detection in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They
are compared exactly rather than by hash.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import bind
from feedmill.llm import arrays
from feedmill.llm.frames import temp_column_name, with_fields, with_column_once
from feedmill.llm.suffix_array import STOP_TOKEN, SuffixArray
from feedmill.operators.iteration import IterationCheckpointer
from feedmill.session import configure

SHARD_BYTES = 4 << 20
# Size of the benchmark block sent to every task. Larger benchmarks need one pass over the corpus per block.
BLOCK_BYTES = 16 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its verbatim overlap with ``benchmark`` (``item_id``, ``text``).

    A match is at least ``window`` consecutive words of an item, or all of a shorter item. Adds
    ``n_words``; ``matches``, the ``start`` and ``length`` in words of each match not contained in
    another; ``longest_match``; ``n_hit``, the number of words covered by any match; the sorted
    ``item_ids``; and ``contaminated``, true if ``n_hit`` is nonzero and at least ``min_percent``
    percent of ``n_words``.

    Rows are scored independently, regardless of their IDs or duplicates. Null and empty texts in
    either input have no words, and an empty benchmark matches nothing. Duplicate item IDs, including
    null, are listed once. Existing columns with the same names as the added ones are overwritten.
    """
    matches_df, result_col = _find_matches(documents, benchmark, window, text)
    return with_fields(
        matches_df, _score_contamination(F.col(result_col), min_percent)
    ).drop(result_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    text: str = "text",
) -> DataFrame:
    """Filter out documents that ``find_contamination`` flags as contaminated, leaving the columns unchanged."""
    matches_df, result_col = _find_matches(documents, benchmark, window, text)
    return matches_df.filter(
        ~_score_contamination(F.col(result_col), min_percent)["contaminated"]
    ).drop(result_col)


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Find the longest word sequence that each ``item_id`` shares with any document, with no minimum length.

    Returns the match's ``length`` and ``item_start``, plus the document ``key`` and ``start`` of one
    occurrence. Items with no matching words are omitted.
    """
    configure(documents.sparkSession)
    texts_df = documents.select(F.col(key).alias("document"), F.col(text).alias("text"))
    id_types = dict(texts_df.dtypes)["document"], dict(benchmark.dtypes)["item_id"]
    schema = "document {}, item_id {}, length long, item_start long, start long".format(
        *id_types
    )
    matches_df = None
    for items in _iter_benchmark_blocks(benchmark):
        block_matches_df = texts_df.mapInArrow(
            partial(_longest_matches_per_shard, items), schema
        )
        matches_df = (
            block_matches_df
            if matches_df is None
            else matches_df.union(block_matches_df)
        )
    longest_match = F.max(
        F.struct("length", "item_start", F.col("document").alias(key), "start")
    )
    return (
        matches_df.groupBy("item_id")
        .agg(longest_match.alias("best"))
        .select("item_id", "best.*")
    )


class _EncodedTexts:
    """Texts encoded with a ``vocabulary`` as one token ID sequence, ``words``, with ``STOP_TOKEN`` after each text.

    Out-of-vocabulary words are also encoded as ``STOP_TOKEN``, since no match can span them.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None) -> None:
        tokenized = arrays.split_words(texts, arrays.ALPHANUMERIC_TABLE)
        tokens = tokenized.spellings()
        self.vocabulary = tokens.unique() if vocabulary is None else vocabulary
        token_ids = (
            pc.index_in(tokens, self.vocabulary).fill_null(STOP_TOKEN - 1).to_numpy()
            + 1
        )
        self.words = np.insert(token_ids, tokenized.bounds[1:], STOP_TOKEN)
        self.counts = tokenized.counts
        self.bounds = arrays.counts_to_offsets(self.counts + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        return text_idx, positions - self.bounds[text_idx]


class _BenchmarkBlock(_EncodedTexts):
    def __init__(self, block: pa.Table) -> None:
        super().__init__(block["text"].combine_chunks())
        self.ids = block["item_id"].combine_chunks()


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the benchmark into one or more blocks of up to roughly ``BLOCK_BYTES`` each."""
    items_df = benchmark.select("item_id", "text")
    total_bytes = (
        items_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    for block_id in range(n_blocks):
        yield _BenchmarkBlock(
            items_df.filter(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id)
            .distinct()
            .toArrow()
        )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, text: str
) -> tuple[DataFrame, str]:
    """Add a temporary column of matches across all benchmark blocks; return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("a window has at least one word")
    checkpointer = IterationCheckpointer(configure(documents.sparkSession), kept=1)
    id_type = dict(benchmark.dtypes)["item_id"]
    schema = f"n_words long, matches array<struct<start: long, length: long>>, item_ids array<{id_type}>"
    result_col = None
    for items in _iter_benchmark_blocks(benchmark):
        prev_col, result_col = result_col, temp_column_name()
        if prev_col:
            documents, _ = checkpointer.step(documents)
        search_udf = arrays.make_text_udf(
            partial(_search_shard, items, window), schema, SHARD_BYTES
        )
        documents = with_column_once(documents, result_col, search_udf(text))
        if prev_col:
            merged = [
                F.concat(f"{prev_col}.{field}", f"{result_col}.{field}").alias(field)
                for field in ("matches", "item_ids")
            ]
            documents = documents.withColumn(
                result_col, F.struct(f"{result_col}.n_words", *merged)
            ).drop(prev_col)
    return documents, result_col


def _score_contamination(search_result: Column, min_percent: int) -> Column:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        n_new_words = end - F.greatest(acc["end"], match["start"])
        return F.struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    def build_metrics(n_hit: Column) -> Column:
        return F.struct(
            search_result["n_words"].alias("n_words"),
            matches.alias("matches"),
            F.zeroifnull(F.array_max(search_result["matches"]["length"])).alias(
                "longest_match"
            ),
            n_hit.alias("n_hit"),
            F.sort_array(F.array_distinct(search_result["item_ids"])).alias("item_ids"),
            (
                (n_hit > 0) & (100 * n_hit >= min_percent * search_result["n_words"])
            ).alias("contaminated"),
        )

    matches = F.sort_array(search_result["matches"])
    return bind(
        F.aggregate(
            matches, F.expr("struct(0L as words, 0L as end)"), accumulate_coverage
        )["words"],
        build_metrics,
    )


def _search_shard(items: _BenchmarkBlock, window: int, texts: pa.Array) -> pa.Array:
    shard = _EncodedTexts(texts, items.vocabulary)
    suffix_array = SuffixArray(shard.words)
    max_lengths = np.zeros(len(shard.words), np.int64)
    doc_item_pairs = [np.zeros(0, np.int64)]
    for length, ngram_starts, low, high in suffix_array.search(
        items.words, all_up_to=window
    ):
        item_idx, _ = items.locate(ngram_starts)
        min_lengths = np.minimum(items.counts[item_idx], window)
        if not (is_match := length >= min_lengths).any():
            continue
        # Ranges for a given length are identical or disjoint, so each position is visited once even if n-grams share it.
        range_starts, first_idx, range_ids = np.unique(
            low[is_match], return_index=True, return_inverse=True
        )
        range_sizes = high[is_match][first_idx] - range_starts
        positions = suffix_array.order[arrays.concat_ranges(range_starts, range_sizes)]
        max_lengths[positions] = length
        if (is_new := min_lengths[is_match] == length).any():
            range_doc_pairs = arrays.distinct(
                arrays.counts_to_group_ids(range_sizes) << 32
                | shard.locate(positions)[0]
            )
            doc_item_pairs.append(
                _join_on_range(
                    range_doc_pairs,
                    arrays.distinct(
                        range_ids[is_new] << 32 | item_idx[is_match][is_new]
                    ),
                )
            )

    positions = np.flatnonzero(max_lengths)
    positions = positions[
        arrays.run_start_mask(np.maximum.accumulate(positions + max_lengths[positions]))
    ]
    doc_idx, start = shard.locate(positions)
    matched_doc_idx, matched_item_idx = np.divmod(
        arrays.distinct(np.concatenate(doc_item_pairs)), 1 << 32
    )
    return arrays.to_struct_array(
        n_words=shard.counts,
        matches=arrays.group_into_lists(
            arrays.to_struct_array(start=start, length=max_lengths[positions]),
            doc_idx,
            len(texts),
        ),
        item_ids=arrays.group_into_lists(
            items.ids.take(matched_item_idx), matched_doc_idx, len(texts)
        ),
    )


def _join_on_range(documents: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Join sorted (range, document) and (range, item) pairs into (document, item). Each pair is packed in an int64."""
    doc_range_ids, doc_idx = np.divmod(documents, 1 << 32)
    item_range_ids, item_idx = np.divmod(items, 1 << 32)
    starts, ends = (
        np.searchsorted(doc_range_ids, item_range_ids, side)
        for side in ("left", "right")
    )
    return doc_idx[arrays.concat_ranges(starts, ends - starts)] << 32 | np.repeat(
        item_idx, ends - starts
    )


def _longest_matches_per_shard(
    items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.iter_chunk_slices(batch["text"], SHARD_BYTES)
    ):
        shard = _EncodedTexts(rows["text"], items.vocabulary)
        suffix_array = SuffixArray(shard.words)
        lengths, item_starts, positions = np.zeros((3, len(items.ids)), np.int64)
        for length, ngram_starts, low, _ in suffix_array.search(
            items.words, all_up_to=1
        ):
            item_idx, item_start = items.locate(ngram_starts)
            is_first = arrays.run_start_mask(item_idx)
            lengths[item_idx[is_first]] = length
            item_starts[item_idx[is_first]] = item_start[is_first]
            positions[item_idx[is_first]] = suffix_array.order[low[is_first]]
        matched_idx = np.flatnonzero(lengths)
        doc_idx, start = shard.locate(positions[matched_idx])
        columns = [
            rows["document"].take(doc_idx),
            items.ids.take(matched_idx),
            lengths[matched_idx],
            item_starts[matched_idx],
        ]
        yield pa.record_batch(
            [*columns, start], ["document", "item_id", "length", "item_start", "start"]
        )
