"""Per-task blocks of user rating histories, packed once so an ALS iteration is a few matmuls."""

import pickle
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from matinee.models.solver import LeastSquaresSolver

_OWNERS_PER_STEP = 4_096


class PairWeights(NamedTuple):
    """Multipliers for a pair's rating sums, each as `(multi-movie user, single-movie user)`."""

    n_ratings: tuple[float, float] = (1.0, 1.0)
    total: tuple[float, float] = (1.0, 1.0)


class BlockSide(NamedTuple):
    """User-movie pairs grouped by owner (user or movie), padded to common widths for batching.

    For each entry, `others` holds the index on the opposite side and `kinds` encodes the rating
    sums: twice their index in `sums`, plus 1 if it is the user's only pair. `sums` holds the
    distinct values of `n_ratings + total * 1j`, and 0 for padding.
    """

    owners: np.ndarray
    widths: np.ndarray
    others: np.ndarray
    kinds: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls,
        owner_idx: np.ndarray,
        other_idx: np.ndarray,
        sums: np.ndarray,
        is_only_pair: np.ndarray,
    ) -> Self:
        order = np.argsort(_downcast(owner_idx), kind="stable")
        counts = np.bincount(owner_idx)
        owners = np.flatnonzero(counts)
        counts = counts[owners]
        alignment = 1 << np.log2(counts / 4).clip(min=0).astype(int)
        widths = -(-counts // alignment) * alignment
        width_order = np.argsort(widths)
        starts = np.empty_like(widths)
        starts[width_order] = widths[width_order].cumsum() - widths[width_order]
        positions = np.repeat(starts - (counts.cumsum() - counts), counts) + np.arange(
            len(owner_idx)
        )

        sum_codes, unique_sums = pd.factorize(sums, use_na_sentinel=False)
        others, kinds = np.zeros((2, widths.sum()), int)
        others[positions], kinds[positions] = (
            other_idx[order],
            (2 * (sum_codes + 1) + is_only_pair)[order],
        )
        columns = owners[width_order], widths[width_order], others, kinds
        return cls(*map(_downcast, columns), np.append(0, unique_sums))

    def equations(
        self, fixed_factors: np.ndarray, weights: PairWeights, pairs_per_step: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of owners with their rating counts, right-hand sides and Gram matrices."""
        n_factors = fixed_factors.shape[1]
        count_by_kind = np.outer(self.sums.real, weights.n_ratings).ravel()
        total_by_kind = np.outer(self.sums.imag, weights.total).ravel()
        offsets = np.append(0, self.widths.cumsum(dtype=int))
        for batch_start in range(0, len(self.owners), _OWNERS_PER_STEP):
            batch = slice(batch_start, batch_start + _OWNERS_PER_STEP)
            owners = self.owners[batch]
            widths = self.widths[batch]
            starts = offsets[batch_start:]
            counts = np.empty(len(owners))
            rhs = np.empty((len(owners), 1, n_factors))
            gram = np.empty((len(owners), n_factors, n_factors))
            boundaries = np.diff(widths) | np.diff(
                starts[: len(owners)] // pairs_per_step
            )
            for lo, hi in pairwise([0, *(np.flatnonzero(boundaries) + 1), len(owners)]):
                entries = slice(starts[lo], starts[hi])
                x = fixed_factors.take(self.others[entries], axis=0).reshape(
                    hi - lo, -1, n_factors
                )
                kinds = self.kinds[entries].reshape(hi - lo, -1).astype(np.intp)
                n = count_by_kind.take(kinds)
                counts[lo:hi] = n.sum(axis=1)
                np.matmul(total_by_kind.take(kinds)[:, None], x, out=rhs[lo:hi])
                np.matmul(np.einsum("opi,op->opi", x, n).mT, x, out=gram[lo:hi])
            yield owners, counts, rhs[:, 0], gram


class RatingBlock(NamedTuple):
    """Complete rating histories for a set of users, indexed both by user and by movie.

    Unanchored users whose only pair is identical get the same vector, so they are deduplicated.
    `copies` counts the users that each remaining row represents.
    """

    by_user: BlockSide
    by_movie: BlockSide
    copies: np.ndarray
    anchor_of: np.ndarray
    anchors: np.ndarray
    pairs_per_step: int

    @classmethod
    def of(
        cls,
        user_idx: np.ndarray,
        movie_idx: np.ndarray,
        sums: np.ndarray,
        anchor_idx: np.ndarray,
        anchors: np.ndarray,
        pairs_per_step: int,
    ) -> tuple[Self, np.ndarray]:
        """Return the block and each user's row in it. `anchor_idx` is -1 for unanchored users."""
        is_only_pair = (np.bincount(user_idx) == 1)[user_idx]
        candidates = np.flatnonzero(is_only_pair & (anchor_idx < 0)[user_idx])
        sum_codes = pd.factorize(sums[candidates], use_na_sentinel=False)[0]
        _, first_idx, group_idx = np.unique(
            sum_codes * (movie_idx.max() + 1) + movie_idx[candidates], True, True
        )
        representative = np.arange(len(anchor_idx))
        representative[user_idx[candidates]] = user_idx[candidates[first_idx]][
            group_idx
        ]
        unique_users, row_idx, copies = np.unique(
            representative, return_inverse=True, return_counts=True
        )

        keep_mask = representative[user_idx] == user_idx
        user_idx = row_idx[user_idx[keep_mask]]
        movie_idx = movie_idx[keep_mask]
        sums = sums[keep_mask]
        is_only_pair = is_only_pair[keep_mask]
        sides = BlockSide.of(user_idx, movie_idx, sums, is_only_pair), BlockSide.of(
            movie_idx, user_idx, sums * copies[user_idx], is_only_pair
        )
        anchor_idx = anchor_idx[unique_users].astype(np.int32)
        return (
            cls(*sides, _downcast(copies), anchor_idx, anchors, pairs_per_step),
            row_idx,
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        by_user, by_movie, *rest = pickle.loads(serialized)
        return cls(BlockSide(*by_user), BlockSide(*by_movie), *rest)

    def to_bytes(self) -> bytes:
        """Pickle as plain tuples of arrays, since executors may be unable to import these classes."""
        return pickle.dumps((tuple(self.by_user), tuple(self.by_movie), *self[2:]))

    def fit_users(
        self,
        movie_factors: np.ndarray,
        solver: LeastSquaresSolver,
        weights: PairWeights,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rating count and fitted vector for each user row in the block."""
        counts = np.empty(len(self.copies))
        user_factors = np.empty((len(self.copies), solver.n_factors), np.float32)
        for user_idx, n, rhs, gram in self.by_user.equations(
            movie_factors, weights, self.pairs_per_step
        ):
            anchored = np.flatnonzero(self.anchor_of[user_idx] >= 0)
            if len(anchored):
                rhs[anchored] += (
                    solver.anchor_weight
                    * self.anchors[self.anchor_of[user_idx[anchored]]]
                )
                gram[anchored] += solver.anchor_weight * np.eye(solver.n_factors)
            counts[user_idx], user_factors[user_idx] = n, solver.best_vectors(
                n, rhs, gram
            )
        return counts, user_factors

    def add_movie_sums(
        self, totals: np.ndarray, user_factors: np.ndarray, weights: PairWeights
    ) -> None:
        """Add each movie's count and terms to `totals`, whose last row covers every user once."""
        user_factors, n_factors = user_factors.astype(np.float64), user_factors.shape[1]
        triu_idx = np.ravel_multi_index(
            np.triu_indices(n_factors), (n_factors, n_factors)
        )
        for movie_idx, n, rhs, gram in self.by_movie.equations(
            user_factors, weights, self.pairs_per_step
        ):
            gram_upper = gram.reshape(len(n), -1).take(triu_idx, axis=1)
            totals[movie_idx] += np.column_stack([n, np.zeros(len(n)), rhs, gram_upper])
        totals[-1, 0] += self.copies.sum()
        totals[-1, 2 + n_factors :] += (
            (user_factors.T * self.copies) @ user_factors
        ).take(triu_idx)


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))
