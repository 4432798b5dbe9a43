"""Approximate nearest neighbour search over sparse unit vectors by cosine similarity.

Uses an inverted file (IVF) index: each vector is assigned to the cell of its nearest pivot, and a
query probes only its nearest cells. The probe count is calibrated by running an exact search for
a sample of queries and taking the smallest count that reaches the target recall.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.keyed import stack, top_n_per_key
from feedmill.sources.folders import materialize

VECTOR_COLUMNS = ["indices", "values"]

# Vectors are projected to this many dimensions for cell assignment, which caps the pivots at 32 MB.
PROJECTED_DIMENSIONS = 256
MAX_PIVOTS = 32_768
CALIBRATION_QUERIES = 400

# To limit skew, large cells are split into blocks of about this many members and this many queries.
BLOCK_ROWS = 20_000
TILE_ROWS = 1024


def nearest_neighbors(
    vectors: DataFrame, k: int, recall: float = 0.95, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``k`` most similar vectors per query, including itself, at approximately the given ``recall``.

    ``vectors`` has a unique ``id``, ``indices``, ``values`` and ``query``, a binary label that is null
    for non-query vectors. It is read several times and should be materialized. The result
    has ``query``, a 1-based ``rank``, ``id`` and the exact ``similarity``, which is always positive.

    Sampling cannot guarantee a ``recall`` of 1, so that case uses a single cell and compares all pairs.
    """
    n_queries = vectors.filter(F.isnotnull("query")).count()
    n_pivots = (
        1 if recall == 1 else min(MAX_PIVOTS, math.ceil(2 * math.sqrt(n_queries)))
    )
    pivots = vectors.sparkSession.sparkContext.broadcast(
        _project_vectors(_sample_queries(vectors, n_pivots, n_queries, seed=1))
    )
    n_probes = 1
    if n_pivots > 1:
        query_sample = _sample_queries(vectors, CALIBRATION_QUERIES, n_queries, seed=2)
        n_probes = _estimate_probe_count(vectors, pivots.value, query_sample, k, recall)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in _iter_tiles(batch)):
            cells = _nearest_cells(_project_vectors(tile), pivots.value, n_probes)
            yield tile.append_column(
                "cells", pa.array(list(cells), pa.list_(pa.int32()))
            )

    assigned = materialize(
        vectors.mapInArrow(assign_cells, f"{vectors.schema.toDDL()}, cells array<int>")
    )
    members = assigned.select("id", *VECTOR_COLUMNS, F.get("cells", 0).alias("cell"))
    queries = assigned.filter(F.isnotnull("query")).select(
        "query", *VECTOR_COLUMNS, F.explode("cells").alias("cell")
    )

    def search_block(block: pa.Table) -> pa.Table:
        is_query = pc.is_valid(block["query"])
        return _find_top_k_matches(
            block.filter(is_query), block.filter(pc.invert(is_query)), k
        )

    blocks = _assign_blocks(stack([members, queries]), block_rows).groupBy(
        "cell", "member_block", "query_block"
    )
    return _top_k_per_query(
        blocks.applyInArrow(search_block, "query binary, id bigint, similarity double"),
        k,
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        matches, ["query"], [F.desc("similarity"), F.asc("id")], k, "rank"
    )


def _sample_queries(
    vectors: DataFrame, sample_size: int, n_queries: int, seed: int
) -> pa.Table:
    """Return a deterministic sample of about ``sample_size`` queries, never more."""
    uniform_hash = F.xxhash64("id", F.lit(seed)) / 2.0**64 + 0.5
    sampled = vectors.filter(
        F.isnotnull("query") & (uniform_hash * n_queries < 2 * sample_size + 20)
    )
    return sampled.orderBy(uniform_hash).limit(sample_size).toArrow()


def _estimate_probe_count(
    vectors: DataFrame, pivots: np.ndarray, queries: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many cells must be probed to reach ``recall`` on the sampled ``queries``."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_matches(
                queries, pa.Table.from_batches([batch]), k
            ).to_batches()

    exact = _top_k_per_query(
        vectors.mapInArrow(search_exact, "query binary, id bigint, similarity double"),
        k,
    )
    # At most k rows per sampled query. Exclude identical vectors, which share the query's cell and inflate recall.
    neighbors = (
        vectors.drop("query")
        .join(F.broadcast(exact.filter("similarity < 1")), "id")
        .toArrow()
    )
    if neighbors.num_rows == 0:
        return 1
    cells = np.concatenate(
        [
            _nearest_cells(_project_vectors(tile), pivots, 1)[:, 0]
            for tile in _iter_tiles(neighbors)
        ]
    )
    cell_ranks = np.argsort(
        _nearest_cells(_project_vectors(queries), pivots, len(pivots)), axis=1
    )
    probe_ranks = cell_ranks[
        pc.index_in(neighbors["query"], queries["query"].combine_chunks()).to_numpy(),
        cells,
    ]
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def _assign_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into blocks, replicating rows so that every query block is paired with every member block."""

    def count_blocks(column: str) -> Column:
        return F.greatest(F.ceil(F.count(column) / block_rows), F.lit(1))

    def explode_block_ids(column: str, count_column: str) -> Column:
        own_block = F.array(F.pmod(F.xxhash64(column), F.col(count_column)))
        return F.explode(
            F.when(F.isnotnull(column), own_block).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    # One row per pivot.
    counts = df.groupBy("cell").agg(
        count_blocks("id").alias("member_blocks"),
        count_blocks("query").alias("query_blocks"),
    )
    return (
        df.join(F.broadcast(counts), "cell")
        .withColumn("member_block", explode_block_ids("id", "member_blocks"))
        .withColumn("query_block", explode_block_ids("query", "query_blocks"))
        .drop("member_blocks", "query_blocks")
    )


def _find_top_k_matches(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar members per query, breaking ties by lowest id."""
    members = members.sort_by("id")
    matches = [
        pa.schema(
            {"query": pa.binary(), "id": pa.int64(), "similarity": pa.float64()}
        ).empty_table()
    ]
    for query_tile in _iter_tiles(queries):
        best = np.empty((len(query_tile), 0))
        best_ids = np.empty((len(query_tile), 0), np.int64)
        for tile in _iter_tiles(members):
            shared_dims = np.intersect1d(_to_coo(query_tile)[1], _to_coo(tile)[1])
            # Round so that equal similarities tie regardless of floating-point summation order.
            scores = np.hstack(
                [
                    best,
                    np.round(
                        _to_dense(query_tile, shared_dims)
                        @ _to_dense(tile, shared_dims).T,
                        12,
                    ),
                ]
            )
            ids = np.hstack(
                [
                    best_ids,
                    np.broadcast_to(
                        tile["id"].to_numpy(), (len(query_tile), len(tile))
                    ),
                ]
            )
            columns = _top_k_indices(scores, k)
            best = np.take_along_axis(scores, columns, 1)
            best_ids = np.take_along_axis(ids, columns, 1)
        rows, ranks = np.nonzero(best > 0)
        matches.append(
            pa.table(
                [
                    query_tile["query"].take(rows),
                    best_ids[rows, ranks],
                    best[rows, ranks],
                ],
                matches[0].schema,
            )
        )
    return pa.concat_tables(matches)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, highest first, breaking ties by lowest index."""
    remaining, columns = scores.copy(), []
    for _ in range(min(k, scores.shape[1])):
        columns.append(remaining.argmax(axis=1))
        remaining[np.arange(len(remaining)), columns[-1]] = -np.inf
    return np.stack(columns, axis=1)


def _nearest_cells(projected: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    distances = -(projected @ pivots.T)
    nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
    ).astype(np.int32)


def _iter_tiles(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (
        table.slice(start, TILE_ROWS) for start in range(0, table.num_rows, TILE_ROWS)
    )


def _to_coo(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["indices"]).to_numpy()
    )
    return (
        rows,
        pc.list_flatten(vectors["indices"]).to_numpy(),
        pc.list_flatten(vectors["values"]).to_numpy(),
    )


def _to_dense(vectors: pa.Table, dimensions: np.ndarray) -> np.ndarray:
    rows, indices, values = _to_coo(vectors)
    mask = np.isin(indices, dimensions)
    dense = np.zeros((vectors.num_rows, len(dimensions)))
    dense[rows[mask], np.searchsorted(dimensions, indices[mask])] = values[mask]
    return dense


def _project_vectors(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    rows, indices, values = _to_coo(vectors)
    projected = np.zeros((vectors.num_rows, PROJECTED_DIMENSIONS), np.float32)
    np.add.at(projected, (rows, indices % PROJECTED_DIMENSIONS), values)
    return projected
