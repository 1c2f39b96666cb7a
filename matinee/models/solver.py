"""Non-negative least squares (NNLS) solver that turns sums into factor vectors within a task.

An id's `terms` are its sum of squared ratings, then the right-hand side of its normal equations,
then the upper triangle of their Gram matrix in row-major order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.functions.vectors import to_list_array, to_matrix

RATING_SUM_COLUMNS = ["n_ratings", "squares", "total"]

_TOLERANCE = 1e-10
_BLOCK_PIVOTS = 12


@dataclass(frozen=True)
class LeastSquaresSolver:
    """Minimises squared error plus `regularisation * n_ratings` times the squared L2 norm.

    A `background` matrix B adds `x'Bx` to the loss of every vector. A vector with an anchor is also
    penalised by `anchor_weight` times its squared distance from that anchor.
    """

    n_factors: int
    regularisation: float
    background: np.ndarray | float = 0.0
    anchor_weight: float = 0.0

    def __post_init__(self):
        if self.regularisation <= 0:
            raise ValueError(
                "Without positive regularisation the best vector need not be unique."
            )

    @property
    def n_terms(self) -> int:
        return (self.n_factors + 1) * (self.n_factors + 2) // 2

    def best_vectors(
        self, n_ratings: np.ndarray, rhs: np.ndarray, gram: np.ndarray
    ) -> np.ndarray:
        """Solve each system. Adds the background and regularisation terms to `gram` in place."""
        if np.any(self.background):
            gram += self.background
        np.einsum("nii->ni", gram)[:] += self.regularisation * n_ratings[:, None]
        return solve_nnls(gram, rhs).astype(np.float32)

    def minimise(
        self, n_ratings: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal vector and its loss for each row of `terms`."""
        squares, rhs, gram_upper = np.split(terms, [1, 1 + self.n_factors], axis=1)
        gram = symmetric_from_upper(gram_upper, self.n_factors)
        x = self.best_vectors(n_ratings, rhs, gram)
        loss = squares[:, 0] + ((np.einsum("nij,nj->ni", gram, x) - 2 * rhs) * x).sum(
            axis=1
        )
        return x, loss.clip(min=0)

    def fit_sorted_users(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate and solve rows sorted by user, carrying each batch's last user into the next."""
        row, column = np.triu_indices(self.n_factors)
        ids = np.empty(0, np.int64)
        sums = np.empty((2 + self.n_factors + len(row), 0))
        for batch in batches:
            n, squares, total = (batch[name].to_numpy() for name in RATING_SUM_COLUMNS)
            x = np.ascontiguousarray(to_matrix(batch["features"]).T)
            terms = np.vstack([n, squares, total * x, (n * x)[row] * x[column]])
            ids, starts = np.unique(
                np.append(ids[-1:], batch["user_id"]), return_index=True
            )
            sums = np.add.reduceat(np.hstack([sums[:, -1:], terms]), starts, axis=1)
            yield self._fitted(ids[:-1], sums[:, :-1])
        yield self._fitted(ids[-1:], sums[:, -1:])

    def _fitted(self, ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        vectors, losses = self.minimise(sums[0], sums[1:].T)
        return pa.record_batch(
            [ids, sums[0].astype(np.int64), to_list_array(vectors), losses],
            names=["user_id", "n_ratings", "features", "loss"],
        )


def solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimise `x'Gx - 2b'x` subject to `x >= 0` for a batch of positive definite systems.

    Uses block principal pivoting: solve with some coordinates fixed at zero, then swap those that
    violate the KKT conditions. Swapping all at once usually converges in a few steps; after
    `_BLOCK_PIVOTS` steps only the first is swapped, which guarantees termination (Murty, 1974).
    """
    x = np.zeros(rhs.shape)
    g, b = np.ascontiguousarray(gram.transpose(1, 2, 0)), np.ascontiguousarray(rhs.T)
    is_free, coordinates = b > 0, np.arange(len(b))[:, None]
    tolerance = _TOLERANCE * np.abs(b).max(axis=0)
    pending, step = np.arange(len(rhs)), 0
    while len(pending):
        candidate = _solve_free(g, b, is_free)
        violations = np.where(
            is_free,
            candidate < 0,
            np.einsum("ijn,jn->in", g, candidate) - b < -tolerance,
        )
        if step >= _BLOCK_PIVOTS:
            violations &= coordinates == violations.argmax(axis=0)
        x[pending], step = candidate.T, step + 1
        unconverged = np.flatnonzero(violations.any(axis=0))
        pending, g, b, is_free, tolerance = (
            values.take(unconverged, axis=-1)
            for values in (pending, g, b, is_free ^ violations, tolerance)
        )
    return x


def _solve_free(gram: np.ndarray, rhs: np.ndarray, is_free: np.ndarray) -> np.ndarray:
    """Solve for the free coordinates by Gaussian elimination, batched along the last axis.

    The systems are so small that the overhead of a library call for each would dominate.
    """
    upper = np.empty_like(gram)
    lower = np.empty_like(gram)
    x = np.empty_like(rhs)
    for j in range(len(rhs)):
        upper[j, j:] = gram[j, j:] - np.einsum(
            "in,ijn->jn", lower[:j, j], upper[:j, j:]
        )
        inverse_pivot = is_free[j] / upper[j, j]
        np.multiply(upper[j, j:], inverse_pivot, out=lower[j, j:])
        x[j] = (rhs[j] - np.einsum("in,in->n", upper[:j, j], x[:j])) * inverse_pivot
    for j in reversed(range(len(rhs) - 1)):
        x[j] -= np.einsum("in,in->n", lower[j, j + 1 :], x[j + 1 :])
    return np.where(is_free, x, 0.0)


def symmetric_from_upper(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    """Build a batch of symmetric matrices from their flattened upper triangles, one per row."""
    row, column = np.triu_indices(size)
    packed_idx = np.empty((size, size), int)
    packed_idx[row, column] = packed_idx[column, row] = np.arange(len(row))
    return upper_triangles.take(packed_idx, axis=1)
