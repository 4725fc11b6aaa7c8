"""Multinomial logistic regression on sparse rows, fitted on a bounded sample and applied inside tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tablewash.llm.ragged import Ragged, block_bounds

_ENTRIES_PER_BATCH = 1 << 16


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the first axis."""
    odds = np.exp(logits - logits.max(axis=0))
    return odds / odds.sum(axis=0)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with a rate that falls to zero. It updates its arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._moments = [
            (np.zeros_like(values), np.zeros_like(values)) for values in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for values, gradient, (mean, square) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            values -= rate * mean / (np.sqrt(square) + 1e-8)


@dataclass(frozen=True)
class LinearModel:
    """One row of ``weights`` and one ``bias`` per class."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, features: Ragged, values: np.ndarray | float) -> np.ndarray:
        """Classes by rows, for rows that list their features, each with its entry in ``values``."""
        rows = features.rows
        sums = [
            np.bincount(rows, weights[features.values] * values, len(features))
            for weights in self.weights
        ]
        return np.stack(sums) + self.bias[:, None]

    @classmethod
    def fit(
        cls,
        features: Ragged,
        values: np.ndarray | float,
        labels: np.ndarray,
        shape: tuple[int, int],
        penalty: float,
        row_weights: np.ndarray | float = 1.0,
        steps: int = 150,
    ) -> "LinearModel":
        """Minimize the summed log loss plus an L2 penalty. ``shape`` is classes by features."""
        model = cls(np.zeros(shape), np.zeros(shape[0]))
        optimizer = Adam([model.weights, model.bias], 0.3, steps)
        truth = labels == np.arange(shape[0])[:, None]
        values = np.broadcast_to(values, len(features.values))
        row_weights = np.broadcast_to(row_weights, len(features))
        for _ in range(steps):
            d_weights = penalty * model.weights
            d_bias = np.zeros(shape[0])
            # A few rows at a time, so that working memory stays small beside the sample itself.
            for first, end in block_bounds(features.offsets, _ENTRIES_PER_BATCH):
                entries = slice(features.offsets[first], features.offsets[end])
                offsets = features.offsets[first : end + 1] - entries.start
                part, own = Ragged(
                    features.values[entries].astype(np.intp), offsets
                ), values[entries].astype(float)
                errors = (
                    softmax(model.logits(part, own)) - truth[:, first:end]
                ) * row_weights[first:end]
                d_weights += [
                    np.bincount(part.values, error.repeat(part.lengths) * own, shape[1])
                    for error in errors
                ]
                d_bias += errors.sum(axis=1)
            optimizer.step([d_weights, d_bias])
        return model
