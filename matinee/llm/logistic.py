"""Sparse, non-negative logistic regression on a bounded sample, with a logit pairing penalty."""

import numpy as np
import pyarrow as pa

MAX_ITERATIONS = 60
NEW_WEIGHTS_PER_ITERATION = 32
MAX_STEP = 1.0
# Regularise the bias with one non-toxic pseudo-example that has no features.
NON_TOXIC_PRIOR = 1.0
BIAS_LIMIT = 12.0


class SparseMatrix:
    """A column-major sparse matrix built from `(columns, values)` rows."""

    def __init__(self, table: pa.Table, n_columns: int):
        columns, values = (
            table[name].combine_chunks() for name in ("columns", "values")
        )
        rows = np.repeat(
            np.arange(len(table), dtype=np.int32), columns.value_lengths().to_numpy()
        )
        order = np.argsort(columns.flatten().to_numpy(), kind="stable")
        self.shape = len(table), n_columns
        self._columns = columns.flatten().to_numpy()[order]
        self._rows = rows[order]
        self._values = values.flatten().to_numpy()[order]
        self._starts = np.searchsorted(self._columns, np.arange(n_columns + 1))

    def column(self, j: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of the entries stored in column `j`."""
        entries = slice(self._starts[j], self._starts[j + 1])
        return self._rows[entries], self._values[entries]

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * row_weights[self._rows], self.shape[1]
        )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    pair_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent with Newton steps.

    The objective is the log loss, plus `l1_penalty` times the sum of the weights, plus half the
    weighted sum of squared logit differences produced by the rows of `pair_diffs`.
    """
    weights, bias = np.zeros(features.shape[1]), 0.0
    logits = np.zeros(len(labels))
    logit_diffs = np.zeros(len(pair_weights))
    for _ in range(MAX_ITERATIONS):
        bias = _fit_bias(logits, labels, bias)
        gradients = l1_penalty + features.column_sums(sigmoid(logits + bias) - labels)
        gradients += pair_diffs.column_sums(pair_weights * logit_diffs)
        candidates = np.flatnonzero((weights == 0) & (gradients < 0))
        ranked_candidates = candidates[
            np.argsort(gradients[candidates].round(9), kind="stable")
        ]

        for j in [
            *np.flatnonzero(weights),
            *ranked_candidates[:NEW_WEIGHTS_PER_ITERATION],
        ]:
            (rows, x), (pairs, dx) = features.column(j), pair_diffs.column(j)
            p = sigmoid(logits[rows] + bias)
            weighted_dx = pair_weights[pairs] * dx
            grad = (
                l1_penalty + x @ (p - labels[rows]) + weighted_dx @ logit_diffs[pairs]
            )
            step = max(
                -weights[j],
                _newton_step(grad, (x * x) @ (p * (1 - p)) + weighted_dx @ dx),
            )
            weights[j] += step
            logits[rows] += step * x
            logit_diffs[pairs] += step * dx
    return weights, _fit_bias(logits, labels, bias)


def _fit_bias(logits: np.ndarray, labels: np.ndarray, bias: float) -> float:
    for _ in range(4):
        p, prior = sigmoid(logits + bias), sigmoid(bias)
        grad = (p - labels).sum() + NON_TOXIC_PRIOR * prior
        bias += _newton_step(
            grad, (p * (1 - p)).sum() + NON_TOXIC_PRIOR * prior * (1 - prior)
        )
    return float(np.clip(bias, -BIAS_LIMIT, BIAS_LIMIT))


def _newton_step(grad: float, curvature: float) -> float:
    return min(MAX_STEP, max(-MAX_STEP, -grad / max(curvature, 1e-12)))
