"""Exact substring deduplication: remove passages that appear verbatim in an earlier document.

Each document is split into aligned blocks of half a window. Every window contains a full block, so
any document that repeats the window also contains that block. Only aligned blocks are indexed, and
every sliding n-gram of block length probes the index. Most probes miss, and cost four bytes each.
A hit is expanded in both directions to the surrounding windows, and matching windows are merged
into maximal repeats. Each window resolves only to the minimum id that contains it, so a passage in
a million documents produces a million results rather than a million squared.

Documents are hash-partitioned into shards of bounded size, and keys into the same number of buckets.
A shard sends each bucket its distinct keys in one packed row, so a hot key is shuffled once per shard.
Two windows are treated as equal if they share a bucket and an independent 64-bit hash. Bucket size
does not grow with the corpus, so the false positive rate per window is below 1e-13.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.frames import MAX_ID
from feedmill.session import configure

SHARD_BYTES = 6 << 20
ROW_BYTES = 64

# Schemas of the rows exchanged between shards and buckets, in stage order. Binary columns are packed arrays.
PROBES_SCHEMA = "shard long, bucket long, keys binary, n long"
HITS_SCHEMA = "shard long, bucket long, hit binary"
WINDOWS_SCHEMA = "shard long, bucket long, hashes binary, ids binary, shared binary"
SOURCES_SCHEMA = "shard long, hashes binary, ids binary"

REPEATS_SCHEMA = "array<struct<start: long, end: long, source_id: long>>"
RESULT_SCHEMA = f"id long, text string, n_words long, n_removed long, repeats {REPEATS_SCHEMA}, count long"


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``key``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the input,
    not the deduplicated text. Returns the integer ``key``; the ``text`` without the removed words and their
    trailing whitespace; ``n_words``; ``n_removed``; and ``repeats``: the ``start`` and exclusive ``end`` word
    offsets of each run of duplicate windows that all first appear in the document ``source_id``.

    Each input row produces one output row, and other columns are dropped. A null text has no words and
    stays null. Rows with the same key are not deduplicated against each other, and null keys sort last.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    configure(documents.sparkSession)
    input_df = documents.select(
        F.col(key).cast("long").alias("id"), F.col(text).alias("text")
    )
    total_bytes = (
        input_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / SHARD_BYTES)
    # Identical rows always hash to the same shard, so collapse them into one row with a count.
    sharded = input_df.withColumn(
        "shard", F.pmod(F.xxhash64("id", "text"), n_shards)
    ).repartition("shard")
    row_counts = sharded.groupBy("shard", "id", "text").count()

    def group_by_shard() -> GroupedData:
        """Group the texts by shard. Spark shuffles them once and reuses that shuffle for all three passes."""
        return row_counts.toDF(*row_counts.columns).groupBy("shard")

    probes = group_by_shard().applyInArrow(
        lambda rows: _emit_probes(window, n_shards, rows), PROBES_SCHEMA
    )
    hits = (
        probes.groupBy("bucket")
        .applyInArrow(_match_blocks, HITS_SCHEMA)
        .groupBy("shard")
    )
    windows = (
        group_by_shard()
        .cogroup(hits)
        .applyInArrow(
            lambda rows, shard_hits: _expand_hits(window, n_shards, rows, shard_hits),
            WINDOWS_SCHEMA,
        )
    )
    sources = (
        windows.groupBy("bucket")
        .applyInArrow(_find_sources, SOURCES_SCHEMA)
        .groupBy("shard")
    )
    deduplicated = (
        group_by_shard()
        .cogroup(sources)
        .applyInArrow(
            lambda rows, shard_sources: _remove_shard_repeats(
                window, rows, shard_sources
            ),
            RESULT_SCHEMA,
        )
    )
    exploded = deduplicated.withColumn(
        "count", F.explode(F.sequence(F.lit(1), "count"))
    ).drop("count")
    return exploded.toDF(key, text, "n_words", "n_removed", "repeats")


class _Shard:
    """The tokenized documents of one shard. The data it sends to buckets is independent of row order."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.number = rows["shard"][0].as_py()
        self.window = window
        self.block = (window + 1) // 2
        self.texts = rows["text"].combine_chunks()
        self.ids = rows["id"].fill_null(MAX_ID).to_numpy()
        self.words = arrays.split_words(self.texts, arrays.CASE_SENSITIVE_TABLE)
        self.hashes, self.remaining = self.words.hashes(), self.words.remaining()

    def probes(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each position where a block fits and its key: the bucket, a flag bit (0 if aligned) and 32 hash bits."""
        n_words = np.repeat(self.words.counts, self.words.counts)
        positions = np.flatnonzero(
            (self.remaining >= self.block) & (n_words >= self.window)
        )
        hashes = arrays.window_hashes(self.hashes, self.block)[positions]
        is_unaligned = ((n_words - self.remaining)[positions] % self.block > 0).astype(
            np.uint64
        )
        return (
            positions,
            _hash_to_bucket(hashes, n_buckets) << 33
            | is_unaligned << 32
            | hashes & 0xFFFFFFFF,
        )

    def address(
        self, buckets: np.ndarray, **payloads: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Pack ``payloads`` into one row per bucket and return the columns and offsets. ``buckets`` must be sorted."""
        bounds = np.append(np.flatnonzero(arrays.run_start_mask(buckets)), len(buckets))
        columns = {
            "shard": np.full(len(bounds) - 1, self.number),
            "bucket": buckets[bounds[:-1]].astype(np.int64),
        }
        return (
            columns
            | {
                name: arrays.to_binary_array(values, bounds)
                for name, values in payloads.items()
            },
            bounds,
        )


def _emit_probes(window: int, n_buckets: int, rows: pa.Table) -> pa.Table:
    """Emit the shard's distinct keys for each bucket, with the ``n`` aligned blocks first."""
    shard = _Shard(rows, window)
    keys = arrays.distinct(shard.probes(n_buckets)[1])
    columns, bounds = shard.address(keys >> 33, keys=keys.astype(np.uint32))
    return pa.table(
        columns | {"n": np.diff(arrays.counts_to_offsets(keys >> 32 & 1 == 0)[bounds])}
    )


def _match_blocks(probes: pa.Table) -> pa.Table:
    """Flag each key that matches another key in the bucket, where at least one of the two is an aligned block."""
    keys, bounds = _unpack(probes["keys"], np.uint32)
    block_index = pd.Index(
        arrays.distinct(keys[arrays.concat_ranges(bounds[:-1], probes["n"].to_numpy())])
    )
    block_ids = block_index.get_indexer(keys) + 1
    is_hit = (block_ids > 0) & (np.bincount(block_ids)[block_ids] > 1)
    return probes.select(["shard", "bucket"]).append_column(
        "hit", arrays.to_binary_array(is_hit, bounds)
    )


def _expand_hits(
    window: int, n_buckets: int, rows: pa.Table, hits: pa.Table
) -> pa.Table:
    """Emit each distinct window around a hit to its bucket, with its minimum document id in this shard."""
    shard = _Shard(rows, window)
    positions, keys = shard.probes(n_buckets)
    keys, key_codes, key_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_hit = _unpack(hits.sort_by("bucket")["hit"], np.bool_)[0] | (key_counts > 1) & (
        keys >> 32 & 1 == 0
    )
    is_candidate = np.zeros(len(shard.hashes), bool)
    is_candidate[positions[is_hit[key_codes]]] = True
    for _ in range(window - shard.block):
        is_candidate[:-1] |= is_candidate[1:].copy()

    starts = np.flatnonzero(is_candidate & (shard.remaining >= window))
    hashes = arrays.window_hashes(shard.hashes, window)[starts]
    ids = shard.ids[shard.words.owners()[starts]]
    buckets = _hash_to_bucket(
        arrays.window_hashes(shard.hashes, window, seed=1)[starts], n_buckets
    )
    order = np.lexsort((hashes, buckets))
    hashes = hashes[order]
    ids = ids[order]
    buckets = buckets[order]
    run_starts = np.flatnonzero(arrays.run_start_mask(hashes, buckets))
    min_ids = np.minimum.reduceat(ids, run_starts)
    max_ids = np.maximum.reduceat(ids, run_starts)
    return pa.table(
        shard.address(
            buckets[run_starts],
            hashes=hashes[run_starts],
            ids=min_ids,
            shared=max_ids > min_ids,
        )[0]
    )


def _find_sources(windows: pa.Table) -> pa.Table:
    """Return, per shard, the global minimum document id of each window that the shard has under a greater id."""
    (hashes, bounds), (ids, _) = _unpack(windows["hashes"], np.uint64), _unpack(
        windows["ids"], np.int64
    )
    window_codes, unique_hashes = pd.factorize(hashes)
    source_ids = np.full(len(unique_hashes), MAX_ID)
    np.minimum.at(source_ids, window_codes, ids)
    is_duplicate = (source_ids[window_codes] < ids) | _unpack(
        windows["shared"], np.bool_
    )[0]
    bounds = arrays.counts_to_offsets(is_duplicate)[bounds]
    payloads = {
        "hashes": hashes[is_duplicate],
        "ids": source_ids[window_codes[is_duplicate]],
    }
    payloads = {
        name: arrays.to_binary_array(values, bounds)
        for name, values in payloads.items()
    }
    return pa.table({"shard": windows["shard"], **payloads}).filter(np.diff(bounds) > 0)


def _remove_shard_repeats(window: int, rows: pa.Table, sources: pa.Table) -> pa.Table:
    shard = _Shard(rows, window)
    words = shard.words
    doc_indices = shard.words.owners()
    duplicate_hashes, first_indices = np.unique(
        _unpack(sources["hashes"], np.uint64)[0], return_index=True
    )
    source_ids = np.append(_unpack(sources["ids"], np.int64)[0][first_indices], MAX_ID)
    window_sources = source_ids[
        pd.Index(duplicate_hashes).get_indexer(
            arrays.window_hashes(shard.hashes, window)
        )
    ]
    starts = np.flatnonzero(
        (window_sources < shard.ids[doc_indices]) & (shard.remaining >= window)
    )

    is_run_start = arrays.run_start_mask(
        starts - np.arange(len(starts)), window_sources[starts], doc_indices[starts]
    )
    run_starts = starts[is_run_start]
    run_ends = starts[np.roll(is_run_start, -1)] + window
    run_docs = doc_indices[run_starts]
    doc_offsets = words.bounds[run_docs]
    repeats = arrays.to_struct_array(
        start=run_starts - doc_offsets,
        end=run_ends - doc_offsets,
        source_id=window_sources[run_starts],
    )

    n_bins = len(doc_indices) + 1
    is_removed = (
        np.cumsum(
            np.bincount(run_starts, minlength=n_bins)
            - np.bincount(run_ends, minlength=n_bins)
        )[:-1]
        > 0
    )
    return pa.table(
        {
            "id": rows["id"],
            "text": _remove_words(shard.texts, words, is_removed),
            "n_words": words.counts,
            "n_removed": np.diff(arrays.counts_to_offsets(is_removed)[words.bounds]),
            "repeats": arrays.group_into_lists(repeats, run_docs, len(rows)),
            "count": rows["count"],
        }
    )


def _remove_words(
    texts: pa.Array, words: arrays.TokenizedTexts, is_removed: np.ndarray
) -> pa.Array:
    data, offsets = arrays.to_byte_buffer(texts.fill_null(""))
    removed_indices = np.flatnonzero(is_removed)
    doc_indices = words.owners()[removed_indices]
    # words.data prefixes each text with a space, so subtract one byte per text up to and including the word's own.
    starts = words.starts[removed_indices] - doc_indices - 1
    ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_indices + 1] - doc_indices - 1,
        offsets[doc_indices + 1],
    )
    remaining_bytes = np.delete(data, arrays.concat_ranges(starts, ends - starts))
    bounds = (
        offsets
        - arrays.counts_to_offsets(ends - starts)[
            np.searchsorted(removed_indices, words.bounds)
        ]
    )
    return pc.if_else(
        texts.is_valid(),
        arrays.to_binary_array(remaining_bytes, bounds).view(pa.string()),
        None,
    )


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> 32) * n_buckets >> 32


def _unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = arrays.to_byte_buffer(column)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize
