"""Near-duplicate detection with b-bit MinHash, verifying every edge against the full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates share one signature.
2. Nodes that share an LSH band are candidates. Buckets with the same minimum node form one group,
   so that two similar documents are compared once rather than once per band.
3. Groups are partitioned into tiles of bounded size. Each tile first compares only packed signatures,
   then fetches the texts of members whose estimated similarity to another member is high enough.
   It returns a spanning forest of the verified edges, never all pairs.
4. In a multi-tile group, members left outside the largest component are compared with all other
   members, so partitioning loses no edges. The cost is their count times the group size, so members
   with too many unique shingles to have any edge are pruned first. This eliminates groups whose
   members only share a passage.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.frames import (
    id_sort_key,
    join_on_expressions,
    materialize_lookup_table,
    with_column_once,
)
from feedmill.llm.minhash import SKETCH_SCHEMA, MinHash
from feedmill.operators.graph import connected_components
from feedmill.operators.keyed import null_safe_join
from feedmill.session import configure
from feedmill.sources.folders import Scratch, materialize

# Approximate node and shingle limits per group slice, whichever is reached first. A tile is one or two slices.
SLICE_NODES = 768
SLICE_SHINGLES = 500_000
DIGEST_COLUMNS = ["high", "low"]
# Columns that identify a row: the document key as a sort key, and the hash of its text.
ROW_KEY_COLUMNS = ["document", "variant"]


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    A document is represented by its distinct word shingles, after splitting on ASCII whitespace and
    lowercasing A to Z; a text shorter than the shingle size is one shingle. Two documents share an
    edge if their Jaccard similarity is at least ``minhash.min_percent``. ``component_id`` is the
    smallest key in the connected component, and the document with that key is kept.

    Each input row produces one output row, without its other columns. Null or empty texts have no
    shingles and no edges. Duplicate rows get the same result, and rows that share a key are connected
    only through their texts. Null keys sort last: a component's ID is null only if all its keys are.
    """
    with Scratch(configure(documents.sparkSession)) as scratch:
        assignments = _assign_components(documents, minhash, key, text, scratch)
        result = assignments.select(
            F.col("id").alias(key),
            "n_shingles",
            F.col("first.id").alias("component_id"),
        )
        return materialize(result).withColumn("kept", F.equal_null(key, "component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest key from each ``find_near_duplicates`` component, unchanged.

    Ties are broken by the smallest text hash, and only one copy of that row is kept.
    """
    row_key = _row_key(key, text)
    with Scratch(configure(documents.sparkSession)) as scratch:
        assignments = _assign_components(documents, minhash, key, text, scratch)
        is_kept = F.bool_and(
            F.expr("document = first.document and variant = first.variant")
        ).alias("stays")
        key_stats = assignments.groupBy(*row_key).agg(
            is_kept, F.count("*").alias("copies")
        )
        duplicate_keys = materialize_lookup_table(
            key_stats.filter("copies > 1 or not stays").drop("copies"), 32
        )
    unique_rows = join_on_expressions(
        documents, duplicate_keys.drop("stays"), row_key, "left_anti"
    )
    if (repeated_keys := duplicate_keys.filter("stays").drop("stays")).isEmpty():
        return unique_rows
    return unique_rows.union(
        join_on_expressions(
            documents, repeated_keys, row_key, "left_semi"
        ).dropDuplicates([key, text])
    )


def _row_key(key: str, text: str) -> dict[str, Column]:
    return {"document": id_sort_key(key), "variant": F.xxhash64(text)}


def _assign_components(
    documents: DataFrame, minhash: MinHash, key: str, text: str, scratch: Scratch
) -> DataFrame:
    """Return each row's ``id``, row key and ``n_shingles``, with its component's canonical row as ``first``."""
    row_key = _row_key(key, text)
    key_columns = [expr.alias(name) for name, expr in row_key.items()]
    texts = documents.select(
        *key_columns, F.col(key).cast("long").alias("id"), F.col(text).alias("text")
    )
    sketch = arrays.make_text_udf(minhash.sketch, SKETCH_SCHEMA)("text")
    sketches = scratch.keep(texts.select(*row_key, "id", F.inline(F.array(sketch))))

    row_struct = F.struct(*row_key, "id")
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    ]
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.min(row_struct).alias("first"), *sketch_aggs)
    )
    nodes = scratch.keep(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    labels = _find_components(minhash, nodes, texts.drop("id"), scratch)
    labelled_nodes = nodes.join(labels, "node").select(
        *DIGEST_COLUMNS, "first", "component"
    )
    canonical_rows = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    merged = null_safe_join(
        labelled_nodes.drop("first"), canonical_rows, ["component"]
    ).select(*DIGEST_COLUMNS, "first")
    canonical_by_digest = (
        merged.union(nodes.select(*DIGEST_COLUMNS, "first"))
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.min("first").alias("first"))
    )
    return null_safe_join(sketches, canonical_by_digest, DIGEST_COLUMNS, "left").select(
        *row_key, "id", "n_shingles", F.coalesce("first", row_struct).alias("first")
    )


def _find_components(
    minhash: MinHash, nodes: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    verify_pairs = partial(_verify_candidate_pairs, minhash, nodes, texts, scratch)
    weight = F.greatest(F.col("n_shingles"), F.lit(SLICE_SHINGLES // SLICE_NODES))
    node_bands = nodes.select(
        "node", weight.alias("weight"), F.explode("bands").alias("band")
    )
    buckets = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("group"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = scratch.keep(
        null_safe_join(node_bands, buckets, ["band"])
        .select("group", "node", "weight")
        .distinct()
    )
    slice_counts = members.groupBy("group").agg(
        _slices(F.sum("weight")).alias("n_slices")
    )
    large_groups = materialize_lookup_table(
        slice_counts.filter("n_slices > 1"), 24, scratch
    )

    slice_id = F.pmod(F.xxhash64("group", "node"), F.coalesce("n_slices", F.lit(1)))
    tiles = members.join(large_groups, "group", "left").select(
        "node", F.xxhash64("group", slice_id).alias("tile")
    )
    labels = connected_components(
        verify_pairs(tiles.withColumn("component", F.col("node")))
    )
    if large_groups.isEmpty():
        return labels
    candidates = _prune_candidates(
        minhash, nodes, texts, scratch, members.join(large_groups, "group", "left_semi")
    )
    labelled = candidates.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    tiles = scratch.keep(_tiles_across_slices(scratch.keep(labelled)))
    if tiles.isEmpty() or (cross_slice_edges := verify_pairs(tiles)).isEmpty():
        return labels
    merged_labels = connected_components(cross_slice_edges)
    relabelled = labels.join(
        merged_labels.toDF("component", "merged"), "component", "left"
    )
    relabelled = relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return relabelled.union(merged_labels).distinct()


def _prune_candidates(
    minhash: MinHash,
    nodes: DataFrame,
    texts: DataFrame,
    scratch: Scratch,
    members: DataFrame,
) -> DataFrame:
    """Return the ``members`` that could reach the similarity threshold, given their group's smallest set.

    A shingle unique to one member is in no intersection, which gives an upper bound on that member's similarities.
    """
    member_info = members.join(
        nodes.select("node", "first.document", "first.variant", "n_shingles"), "node"
    )
    member_info = materialize_lookup_table(member_info, 64, scratch)
    node_texts = _fetch_texts(texts, member_info).join(
        member_info.select(*ROW_KEY_COLUMNS, "node").distinct(), ROW_KEY_COLUMNS
    )
    shingle_sets = with_column_once(
        node_texts,
        "shingles",
        arrays.make_text_udf(minhash.shingle_lists, "array<long>")("text"),
    )
    shingles = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_own"))
    )
    min_sizes = member_info.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    member_stats = null_safe_join(member_info, min_sizes, ["group"]).join(
        unique_counts, "node", "left"
    )
    max_intersection = F.col("n_shingles") - F.zeroifnull("n_own")
    min_union = F.zeroifnull("n_own") + F.greatest(max_intersection, "smallest")
    return member_stats.filter(
        100 * max_intersection >= minhash.min_percent * min_union
    ).select(*members.columns)


def _tiles_across_slices(members: DataFrame) -> DataFrame:
    """Build tiles pairing each slice outside a group's core (largest component) with all its other slices."""
    components = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = components.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("core"),
        _slices(F.max("weight")).alias("inner"),
        _slices(F.sum("weight") - F.max("weight")).alias("outer"),
    )
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    in_core = F.expr("component = core")
    node_hash = F.xxhash64("group", "node")
    slice_pairs = null_safe_join(members, groups.filter(n_outer > 0), ["group"]).select(
        "group",
        "node",
        "component",
        F.when(in_core, n_outer + F.pmod(node_hash, n_inner))
        .otherwise(F.pmod(node_hash, n_outer))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ).alias("other"),
    )
    tile_id = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return slice_pairs.filter("own != other").select(
        "node", tile_id.alias("tile"), "component"
    )


def _slices(weight: Column) -> Column:
    return F.ceil(weight / SLICE_SHINGLES)


def _verify_candidate_pairs(
    minhash: MinHash,
    nodes: DataFrame,
    texts: DataFrame,
    scratch: Scratch,
    tiles: DataFrame,
) -> DataFrame:
    """Return edges (``a``, ``b``) between components that share a tile and are verified near-duplicates."""

    @F.arrow_udf("array<boolean>")
    def has_candidate_pair(tiles: pa.Array) -> pa.Array:
        masks = [
            pairs.any(axis=1) for _, pairs in _iter_tile_candidates(minhash, tiles)
        ]
        return arrays.to_list_array(
            np.concatenate(masks), arrays.counts_to_offsets(tiles.value_lengths())
        )

    @F.arrow_udf("array<long>")
    def merge_components(tiles: pa.Array) -> pa.Array:
        members = tiles.flatten()
        texts = members.field("text")
        components = members.field("component").to_numpy()
        labels = [
            minhash.connect(pairs, texts[tile], components[tile])
            for tile, pairs in _iter_tile_candidates(minhash, tiles)
        ]
        return arrays.to_list_array(
            np.concatenate(labels), arrays.counts_to_offsets(tiles.value_lengths())
        )

    def apply_per_tile(
        members: DataFrame, tile_udf: Callable[[str], Column]
    ) -> DataFrame:
        grouped = members.groupBy("tile").agg(
            F.collect_list(F.struct(*members.columns)).alias("member")
        )
        results = grouped.select(
            F.inline(F.arrays_zip("member", tile_udf("member").alias("answer")))
        )
        return results.select("member.*", "answer")

    with_signatures = tiles.join(
        nodes.select(
            "node", "first.document", "first.variant", "n_shingles", "signature"
        ),
        "node",
    )
    candidates = (
        apply_per_tile(with_signatures, has_candidate_pair)
        .filter("answer")
        .drop("answer")
    )
    candidates = materialize_lookup_table(
        candidates, 64 + F.octet_length("signature"), scratch
    )
    merged = apply_per_tile(
        null_safe_join(_fetch_texts(texts, candidates), candidates, ROW_KEY_COLUMNS),
        merge_components,
    )
    return scratch.keep(
        merged.selectExpr("component as a", "answer as b").filter("a != b")
    )


def _fetch_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    return texts.join(candidates, ROW_KEY_COLUMNS, "left_semi").distinct()


def _iter_tile_candidates(
    minhash: MinHash, tiles: pa.Array
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's index range in the flattened ``tiles`` and its candidate pairs."""
    members = tiles.flatten()
    signatures = arrays.to_byte_buffer(members.field("signature"))[0].reshape(
        len(members), -1
    )
    sizes = members.field("n_shingles").to_numpy()
    components = members.field("component").to_numpy()
    offsets = arrays.counts_to_offsets(tiles.value_lengths()).tolist()
    for tile in map(slice, offsets, offsets[1:]):
        yield tile, minhash.promising_pairs(
            signatures[tile], sizes[tile], components[tile]
        )
