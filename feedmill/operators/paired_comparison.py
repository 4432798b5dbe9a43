"""Fit Bradley-Terry skills to pairwise results using distributed L-BFGS, with each vector stored as a column.

Each step is one pass over the results. The vectors are never collected to the driver, since their dot
products are enough to compute the search direction (Chen, Wang and Zhou, "Large-scale L-BFGS using
MapReduce", 2014).
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import weighted_sum
from feedmill.operators.iteration import IterationCheckpointer, join_state

# Number of previous steps used to compute the search direction.
LBFGS_HISTORY_SIZE = 6
MAX_PASSES = 1000


def fit_skills(results: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Return ``skill``, ``games`` and ``wins`` per ``player`` from results (``winner``, ``loser``, ``games``).

    Skills minimise the logistic loss plus an L2 penalty of half the sum of squared skills. The penalty
    makes the largest gradient a bound on the largest error, so each returned skill is within
    ``tolerance`` of the optimum. ``results`` is read in every pass and should be materialized.
    """
    checkpointer = IterationCheckpointer(results.sparkSession)
    player_results = results.selectExpr(
        "games", "stack(2, winner, games, loser, 0L) as (player, wins)"
    )
    initial_state = (
        player_results.groupBy("player")
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        .selectExpr(
            "*",
            "0d as skill",
            "games / 2 - wins as gradient",
            "1 + games / 4 as curvature",
        )
        .selectExpr("*", "games * ln(2) / 2 as loss")
    )
    depth, step_size = 0, 1.0
    state, metrics = checkpointer.step(initial_state, **_step_metrics(depth))
    for _ in range(MAX_PASSES):
        if metrics["steepest"] <= tolerance:
            return state.select("player", "games", "wins", "skill")
        next_depth = min(depth + 1, LBFGS_HISTORY_SIZE)
        updated = _apply_step(
            results,
            state,
            step_size * _search_direction(metrics, depth),
            next_depth,
            metrics["rows"],
        )
        trial_state, trial_metrics = checkpointer.step(
            updated, **_step_metrics(next_depth)
        )
        # Allow for floating-point error in the sum over all games.
        if trial_metrics["loss"] <= metrics["loss"] * (1 + 1e-12):
            state = trial_state
            metrics = trial_metrics
            depth = next_depth
            step_size = 1.0
        else:
            checkpointer.undo()
            step_size /= 2
    raise RuntimeError(f"the skills did not settle in {MAX_PASSES} passes")


def _apply_step(
    results: DataFrame, state: DataFrame, step: Column, depth: int, n_players: int
) -> DataFrame:
    """Return the state after ``step``. ``step0`` and ``change0`` hold the latest skill and gradient deltas."""
    updated = state.withColumn("step", step).withColumn(
        "skill", F.col("skill") + F.col("step")
    )
    games = join_state(
        results,
        updated.selectExpr("player as winner", "skill as own"),
        "winner",
        n_players,
    )
    games = join_state(
        games,
        updated.selectExpr("player as loser", "skill as other"),
        "loser",
        n_players,
    )
    terms = games.selectExpr(
        "games",
        "1 / (1 + exp(own - other)) as upset",
        "greatest(other - own, 0) + log1p(exp(-abs(other - own))) as loss",
        "stack(2, winner, -1, loser, 1) as (player, sign)",
    )
    player_totals = terms.groupBy("player").agg(
        F.expr("sum(games * sign * upset) as pull"),
        F.expr("sum(games * upset * (1 - upset)) as bend"),
        F.expr("sum(games * loss) as misfit"),
    )
    return join_state(player_totals, updated, "player", n_players).selectExpr(
        "player",
        "games",
        "wins",
        "skill",
        "skill + pull as gradient",
        "1 + bend as curvature",
        "(misfit + skill * skill) / 2 as loss",
        "step as step0",
        "skill + pull - gradient as change0",
        *[
            f"{kind}{lag - 1} as {kind}{lag}"
            for lag in range(1, depth)
            for kind in ("step", "change")
        ],
    )


def _basis_vectors(depth: int) -> tuple[list[str], list[str]]:
    """Return SQL expressions for the search direction's basis vectors and the gradients used in their dot products."""
    gradients = [f"change{lag}" for lag in range(depth)] + ["gradient"]
    return [f"step{lag}" for lag in range(depth)] + [
        f"{name} / curvature" for name in gradients
    ], gradients


def _step_metrics(depth: int) -> dict[str, Column]:
    basis, gradients = _basis_vectors(depth)
    dot_products = ", ".join(
        f"sum({vector} * {gradient})" for vector in basis for gradient in gradients
    )
    max_gradient = F.zeroifnull(F.max(F.abs("gradient")))
    return {
        "loss": F.sum("loss"),
        "steepest": max_gradient,
        "products": F.expr(f"array({dot_products})"),
    }


def _search_direction(metrics: dict, depth: int) -> Column:
    """Run the L-BFGS two-loop recursion on basis coefficients, starting from the inverse of the Hessian's diagonal."""
    basis, gradients = _basis_vectors(depth)
    dot_products = np.reshape(metrics["products"], (len(basis), len(gradients)))
    valid_lags = [lag for lag in range(depth) if dot_products[lag, lag] > 0]
    gradient_coeffs = np.zeros(len(gradients))
    gradient_coeffs[-1] = 1.0
    for lag in valid_lags:
        gradient_coeffs[lag] = (
            -(dot_products[lag] @ gradient_coeffs) / dot_products[lag, lag]
        )
    basis_coeffs = np.concatenate([np.zeros(depth), gradient_coeffs])
    for lag in reversed(valid_lags):
        basis_coeffs[lag] = (
            -gradient_coeffs[lag]
            - (basis_coeffs @ dot_products[:, lag]) / dot_products[lag, lag]
        )
    return weighted_sum(-basis_coeffs, basis)
