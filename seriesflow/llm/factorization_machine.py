"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from seriesflow.llm.arrays import lengths_to_offsets, concat_ranges

# Standard Adam hyperparameters: beta1, beta2 and epsilon.
MEAN_DECAY, SQUARE_DECAY, FLOOR = 0.9, 0.999, 1e-8


class SparseRows(NamedTuple):
    """Feature vectors in compressed sparse row (CSR) format. Every row has at least one feature."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> "SparseRows":
        """Build from one `(indices, values)` pair per row."""
        indices, values = zip(*rows)
        return cls(
            lengths_to_offsets(list(map(len, indices))),
            np.concatenate(indices),
            np.concatenate(values),
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.indices[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per row along the last axis, which holds one value per stored entry."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A linear weight and a latent factor vector per feature. Pairwise interactions are factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        width: int,
        rank: int = 8,
        steps: int = 500,
        batch_size: int = 64,
        learning_rate: float = 0.02,
        l2_penalty: float = 1e-4,
    ) -> "FactorizationMachine":
        """Minimise the logistic loss with Adam. With no training rows, the model always predicts 0.5."""
        model = cls(np.zeros(1), np.zeros(width), np.zeros((rank, width)))
        if not len(labels):
            return model
        rng = np.random.default_rng(0)
        model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
        parameters = (model.bias, model.weights, model.factors)
        moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=batch_size)
            grads = model.gradients(rows.take(batch_indices), labels[batch_indices])
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - SQUARE_DECAY**step)
                / (1 - MEAN_DECAY**step)
            )
            for parameter, grad, (first_moment, second_moment) in zip(
                parameters, grads, moments
            ):
                grad = grad + l2_penalty * parameter
                first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
                second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + FLOOR)
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute each row's logit in time linear in its number of features.

        For each factor, the sum of pairwise products equals (square of the sum - sum of squares) / 2.
        """
        total = self.bias + rows.sums(self.weights[rows.indices] * rows.values)
        for factor in self.factors:
            terms = factor[rows.indices] * rows.values
            total += (rows.sums(terms) ** 2 - rows.sums(terms**2)) / 2
        return total

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return (1 + np.tanh(self.logits(rows) / 2)) / 2

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        lengths = np.diff(rows.offsets)
        errors = (self.probabilities(rows) - labels) / len(labels)
        entry_grads = np.repeat(errors, lengths) * rows.values
        terms = self.factors.take(rows.indices, axis=1) * rows.values
        other_sums = np.repeat(rows.sums(terms), lengths, axis=1) - terms

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.indices, entry_values, len(self.weights))

        factor_grads = np.stack(
            [sum_by_feature(entry_grads * other_sum) for other_sum in other_sums]
        )
        return errors.sum(keepdims=True), sum_by_feature(entry_grads), factor_grads
