"""Graph algorithms implemented as iterative joins and aggregations, without collecting adjacency lists."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import weighted_sum
from feedmill.operators.iteration import IterationCheckpointer, join_state
from feedmill.operators.keyed import stack
from feedmill.sources.folders import Scratch, materialize

# Number of PageRank iterations combined into one query plan and one checkpoint write.
STEPS_PER_WRITE = 8
MAX_WRITES = 200
SCORE_DELTAS = [f"(score{step + 1} - score{step})" for step in range(STEPS_PER_WRITE)]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``node`` from weighted edges (``source``, ``target``, ``weight``).

    Ranks sum to 1, and each has a relative error of at most ``tolerance``. Dangling nodes distribute
    their rank uniformly, which only scales the solution, so the iteration omits that term
    and solves ``score = 1 + damping * inflow``. If an iteration changes no score by more than ``e``,
    every score is within relative error ``e`` of its limit.
    """
    spark = edges.sparkSession
    checkpointer = IterationCheckpointer(spark)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) as (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"), F.lit(1 / (1 - damping)).alias("score")
    )
    state, metrics = checkpointer.step(nodes)
    n_nodes = metrics["rows"]

    with Scratch(spark) as scratch:
        weighted = edges.join(state, edges.source == state.node)
        transitions = weighted.select(
            "source", "target", (F.col("weight") / F.col("outflow")).alias("share")
        )
        # Self-loops with a null share preserve every node and its previous scores across iterations.
        links = scratch.keep(
            stack([transitions, state.selectExpr("node as source", "node as target")])
        )
        scores = state.selectExpr("node", "score as score0")
        for _ in range(MAX_WRITES):
            for step in range(STEPS_PER_WRITE):
                scores = _propagate_scores(links, scores, n_nodes, step, damping)
            scores, max_delta, total_score = _extrapolate(
                *checkpointer.step(scores, products=_delta_dot_products())
            )
            # The total has the same error bound as the scores, so normalizing can double the error.
            if max_delta <= 0.45 * tolerance:
                return scores.select(
                    "node", (F.col("score0") / F.lit(total_score)).alias("rank")
                )
    raise RuntimeError(
        f"the ranks did not settle in {MAX_WRITES * STEPS_PER_WRITE} steps"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node as its ``component``.

    Each iteration maps every node to the minimum of its neighbourhood and contracts the graph.
    The first orders nodes by id, which resolves every component whose members are all adjacent to its
    minimum. Later ones order by hash, which removes a roughly constant fraction of nodes regardless of id,
    so even a long chain takes O(log n) iterations. Nodes that have only self-loops are excluded.
    """
    levels = []
    with Scratch(edges.sparkSession) as scratch:
        for seed in count():
            canonical_edges = edges.filter("a != b").selectExpr(
                "least(a, b) as a", "greatest(a, b) as b"
            )
            edges = scratch.keep(canonical_edges.distinct())
            if levels and edges.isEmpty():
                break
            min_endpoint = F.expr(
                f"least(struct(xxhash64(a, {seed}), a as id), struct(xxhash64(b, {seed}), b as id))"
            )
            leader = F.min(min_endpoint)["id"] if levels else F.min("a")
            endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
            leaders = scratch.keep(
                endpoints.groupBy("node").agg(leader.alias("component"))
            )
            levels.append(leaders)
            for endpoint in ("a", "b"):
                edges = (
                    edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                    .drop(endpoint)
                    .withColumnRenamed("leader", endpoint)
                )

        labels = levels.pop()
        for level in reversed(levels):
            merged = level.join(
                labels.toDF("component", "merged_into"), "component", "left"
            )
            labels = merged.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        return materialize(labels)


def _propagate_scores(
    links: DataFrame, scores: DataFrame, n_nodes: int, step: int, damping: float
) -> DataFrame:
    """Run one PageRank iteration and add the resulting scores as a new column."""
    previous_scores = [
        f"max(if(share is null, score{i}, null)) as score{i}" for i in range(step + 1)
    ]
    next_score = (
        f"1 + {damping!r}d * zeroifnull(sum(share * score{step})) as score{step + 1}"
    )
    contributions = join_state(
        links, scores.withColumnRenamed("node", "source"), "source", n_nodes
    )
    return contributions.groupBy(F.col("target").alias("node")).agg(
        *map(F.expr, [*previous_scores, next_score])
    )


def _delta_dot_products() -> Column:
    dot_products = ", ".join(
        f"zeroifnull(sum({left} * {right}))"
        for left in SCORE_DELTAS
        for right in SCORE_DELTAS
    )
    return F.expr(f"array({dot_products})")


def _extrapolate(iterates: DataFrame, metrics: dict) -> tuple[DataFrame, float, float]:
    """Combine recent iterates to minimize the residual, returning the scores, maximum delta and total score.

    This is reduced rank extrapolation, which roughly halves the iterations needed. It is used only if its
    residual is smaller than the last iterate's, so convergence is at least as fast as plain iteration.
    """
    gram_matrix = np.reshape(metrics["products"], (STEPS_PER_WRITE, STEPS_PER_WRITE))
    regularized = gram_matrix + (1e-13 * np.trace(gram_matrix) or 1.0) * np.eye(
        STEPS_PER_WRITE
    )
    raw_weights = np.linalg.pinv(regularized, hermitian=True).sum(axis=1)
    candidates = [np.eye(STEPS_PER_WRITE)[-1], raw_weights / raw_weights.sum()]
    scores = [
        weighted_sum(weights, [f"score{step + 1}" for step in range(STEPS_PER_WRITE)])
        for weights in candidates
    ]
    deltas = [F.abs(weighted_sum(weights, SCORE_DELTAS)) for weights in candidates]
    agg_exprs = [
        expr
        for delta, score in zip(deltas, scores)
        for expr in (F.sum(delta), F.max(delta), F.sum(score))
    ]
    candidate_stats = np.reshape(
        iterates.agg(*map(F.zeroifnull, agg_exprs)).first(), (len(candidates), -1)
    )
    best_index = candidate_stats[:, 0].argmin()
    _, max_delta, total_score = candidate_stats[best_index].tolist()
    return (
        iterates.select("node", scores[best_index].alias("score0")),
        max_delta,
        total_score,
    )
