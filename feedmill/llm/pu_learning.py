"""A sparse linear classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled examples are a mixture of both classes. Given the positive class ``prior``, the risk on
negatives is the loss on the mixture minus the prior times the loss on the positives. A flexible model
can drive that estimate below zero by overfitting the positives, so it is constrained to be non-negative.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedmill.llm import arrays


class Examples(NamedTuple):
    """A sparse binary feature matrix in COO format (``columns``, ``rows``), with normalized row weights in ``shares``."""

    columns: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, features: pa.Array, counts: np.ndarray) -> "Examples":
        """Build from lists of feature indices, where ``counts`` gives the number of examples each list represents."""
        rows = arrays.counts_to_group_ids(features.value_lengths().to_numpy())
        return cls(
            features.flatten().to_numpy().astype(np.int64),
            rows,
            counts / max(counts.sum(), 1),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's sigmoid score, from 0 to 1. The last element of ``weights`` is the bias."""
        margins = (
            np.bincount(self.rows, weights[self.columns], len(self.shares))
            + weights[-1]
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted mean score (the sigmoid loss for labelling these rows negative) and its gradient."""
        scores = self.scores(weights)
        margin_grads = self.shares * scores * (1 - scores)
        gradient = np.append(
            np.bincount(self.columns, margin_grads[self.rows], len(weights) - 1),
            margin_grads.sum(),
        )
        return float((self.shares * scores).sum()), gradient


def fit(
    positives: Examples,
    unlabelled: Examples,
    prior: float,
    n_features: int,
    penalty: float,
    n_steps: int = 300,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Fit the weights and bias by minimising the non-negative PU risk with Adam.

    Feature weights are constrained to be non-negative, with an L1 penalty of strength ``penalty``.
    """
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, n_steps + 1):
        positive_score, positive_grad = positives.mean_score(weights)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights)
        negative_risk = unlabelled_score - prior * positive_score
        negative_grad = unlabelled_grad - prior * positive_grad
        # The risk on positives is prior * (1 - positive_score). If negative_risk is below zero, use gradient ascent on it.
        gradient = (
            negative_grad - prior * positive_grad
            if negative_risk >= 0
            else -negative_grad
        )
        gradient[:-1] += penalty
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
