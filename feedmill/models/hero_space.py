"""Hero indexing, pair counts and PCA for the co-occurrence models. Every hero is included as a dimension."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedmill.operators.ordered import with_row_index
from feedmill.sources.folders import Scratch

# Tracking extra axes makes the requested ones converge in fewer passes.
OVERSAMPLING_DIMENSIONS = 80
TOLERANCE = 1e-8
MAX_PASSES = 1000


def index_heroes(occurrences: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Return each ``hero_id`` with a zero-based ``slot`` index, most frequent first, and the number of heroes."""
    hero_counts = occurrences.groupBy("hero_id").agg(F.count("*").alias("mentions"))
    return with_row_index(hero_counts, [F.desc("mentions"), "hero_id"], "slot", scratch)


def count_co_occurrences(hero_lists: DataFrame) -> DataFrame:
    """Count the ``heroes`` arrays containing each (``hero_id``, ``other_id``) pair, as column ``together``.

    Each task pre-aggregates its own pairs, so only counts are shuffled.
    """
    exploded = hero_lists.select("heroes", F.explode("heroes").alias("hero_id"))
    pairs = exploded.select("hero_id", F.explode("heroes").alias("other_id")).filter(
        "hero_id != other_id"
    )
    return pairs.groupBy("hero_id", "other_id").agg(F.count("*").alias("together"))


def project_onto_principal_axes(
    profiles: DataFrame, n_features: int, dimensions: int
) -> DataFrame:
    """Replace each ``profile`` with an ``embedding``: its L2-normalised projection onto the principal axes.

    A profile is a sparse vector of size ``n_features``, stored as (``place``, ``value``) entries with unique
    indices. A profile equal to the mean maps to the zero vector. One orthogonal to all principal axes falls
    back to a fixed random projection, which keeps similar profiles close. ``profiles`` is scanned several
    times and should be materialized.
    """
    n_features = max(n_features, dimensions)
    n_profiles = profiles.count()
    sums = (
        profiles.select(F.inline("profile"))
        .groupBy("place")
        .agg(F.sum("value").alias("sum"))
        .toArrow()
    )
    mean = np.bincount(
        sums["place"].to_numpy(), sums["sum"].to_numpy(), n_features
    ) / max(n_profiles, 1)
    axes = (
        _compute_principal_axes(profiles, mean, dimensions)
        if n_profiles
        else np.zeros((n_features, dimensions))
    )
    axes = np.hstack(
        [
            axes,
            np.random.default_rng(1).standard_normal(axes.shape) / np.sqrt(dimensions),
        ]
    )
    projected_mean = mean @ axes

    @F.arrow_udf("array<double>")
    def project(indices: pa.Array, values: pa.Array) -> pa.Array:
        vectors = [
            np.dot(vals, axes[idx]) - projected_mean
            for idx, vals in zip(indices.to_pylist(), values.to_pylist())
        ]
        principal, fallback = np.hsplit(np.reshape(vectors, (-1, 2 * dimensions)), 2)
        use_principal = np.linalg.norm(principal, axis=1) > 1e-6 * np.linalg.norm(
            fallback, axis=1
        )
        vectors = np.where(use_principal[:, None], principal, fallback)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit_vectors = np.divide(
            vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-9
        )
        return pa.array(list(unit_vectors), pa.list_(pa.float64()))

    return profiles.withColumn(
        "embedding", project("profile.place", "profile.value")
    ).drop("profile")


def _compute_principal_axes(
    profiles: DataFrame, mean: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the leading eigenvectors of the profiles' scatter matrix without forming it (LOBPCG; Knyazev, 2001).

    Each pass multiplies the matrix by a tall-and-skinny basis. The next basis spans the current
    eigenvector estimates, their residuals and the previous estimates.
    """
    rdd = profiles.select("profile.place", "profile.value").rdd
    block_size = dimensions + OVERSAMPLING_DIMENSIONS

    def multiply_partition(
        basis: np.ndarray, partition: Iterator[Row]
    ) -> Iterator[np.ndarray]:
        product = np.zeros(basis.shape)
        projected_mean = mean @ basis
        for indices, values in partition:
            product[indices] += np.outer(
                values, np.dot(values, basis[indices]) - projected_mean
            )
        yield product

    subspace = np.random.default_rng(0).standard_normal((len(mean), 3 * block_size))
    for _ in range(MAX_PASSES):
        basis = np.linalg.svd(subspace, full_matrices=False)[0]
        product = rdd.mapPartitions(partial(multiply_partition, basis)).treeReduce(
            np.add
        )
        eigvals, eigvecs = (
            result[..., ::-1][..., :block_size]
            for result in np.linalg.eigh(basis.T @ product)
        )
        axes = basis @ eigvecs
        residuals = (product @ eigvecs - axes * eigvals) / max(eigvals[0], 1)
        if np.linalg.norm(residuals[:, :dimensions]) <= TOLERANCE:
            return axes[:, :dimensions]
        subspace = np.hstack([axes, residuals, subspace[:, :block_size]])
    raise RuntimeError(f"the main axes have not settled after {MAX_PASSES} passes")
