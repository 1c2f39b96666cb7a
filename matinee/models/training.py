"""Train the factor model with non-negative alternating least squares (ALS).

Each iteration solves exactly for every user's vector, then for every movie's. Sums are computed by
partial aggregation and each id is solved once, so the model does not depend on how the ratings are
partitioned or on key skew.

If the movie catalogue is small enough it is broadcast, and an iteration is one pass over blocks of
user histories that shuffles only per-movie sums. A larger catalogue runs the same steps with joins.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.stars import PAIR_KEYS, is_valid_rating
from matinee.functions.vectors import to_list_array, to_matrix
from matinee.models.blocks import RatingBlock, PairWeights
from matinee.models.factors import N_FACTORS, REGULARISATION, FactorModel
from matinee.models.least_squares import (
    initial_factors,
    fit_users,
    gram_matrix,
    normal_equations,
    rating_sums,
    solve,
)
from matinee.models.solver import LeastSquaresSolver, symmetric_from_upper
from matinee.operators.joins import Spread, skew_join
from matinee.operators.partitioning import partition_count_for_rows
from matinee.session import session_defaults
from matinee.sources.dataset import SCHEMAS
from matinee.storage.scratch import materialize, materialize_with_cleanup
from matinee.storage.tables import empty_frame

MAX_BROADCAST_MOVIES = 200_000
MIN_PAIRS_PER_TASK = 10_000
PAIRS_PER_STEP = 5_000

# Index of the row of sums over all users, regardless of which movies they rated.
_ALL_USERS = -1
# Each movie's sums are packed as raw float64 bytes, which Spark copies without unpacking them.
_SUMS_SCHEMA = "place long, sums binary"
_BLOCKS_SCHEMA = "block binary, members binary"
_COUNTS_SCHEMA = "user_id bigint, n_ratings bigint"
_USERS_SCHEMA = f"{_COUNTS_SCHEMA}, features array<float>"
# With any lower limit Spark checks the Arrow batch size after each row, which takes longer than
# writing a narrow row. The limit on rows per batch still applies.
_UNLIMITED_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


@dataclass(frozen=True)
class Settings:
    """ALS hyperparameters.

    With `implicit`, every user-movie combination also counts as a rating of 0, as required for
    implicit feedback such as viewings.
    """

    n_factors: int = N_FACTORS
    regularisation: float = REGULARISATION
    iterations: int = 10
    seed: int = 42
    implicit: bool = False


@dataclass(frozen=True)
class HistoryBlocks:
    """User-movie pairs partitioned by user into blocks of bounded size, one row per block.

    Movie factors and sums are matrices whose rows follow the order of `movie_ids`.
    """

    movie_ids: np.ndarray
    blocks: DataFrame
    n_tasks: int

    @classmethod
    def of(cls, pairs: DataFrame, anchors: DataFrame | None = None) -> Self | None:
        """Build the blocks, or return None if there are no pairs or too many movies to broadcast.

        `anchors` has columns `(user_id, anchor)`. A pair's sums may be split across several rows.
        `pairs` is scanned twice.
        """
        movie_counts = (
            pairs.groupBy("movie_id").count().limit(MAX_BROADCAST_MOVIES + 1).toArrow()
        )
        if not 0 < len(movie_counts) <= MAX_BROADCAST_MOVIES:
            return None
        movie_ids = np.sort(movie_counts["movie_id"].to_numpy())
        n_pairs = movie_counts["count"].to_numpy().sum()
        rows = pairs.select(*PAIR_KEYS, "n_ratings", "total")
        if anchors is not None:
            rows = rows.withColumn("anchor", F.array())
            rows = rows.unionByName(anchors.dropna(), allowMissingColumns=True)
        max_partitions = math.ceil(n_pairs / MIN_PAIRS_PER_TASK)
        by_user = rows.repartition(
            min(max_partitions, partition_count_for_rows(pairs.sparkSession, n_pairs)),
            "user_id",
        )
        blocks = by_user.mapInArrow(
            partial(_build_block, movie_ids, PAIRS_PER_STEP), _BLOCKS_SCHEMA
        )
        with session_defaults(pairs.sparkSession, _UNLIMITED_BATCH_CONFIG):
            blocks = materialize(blocks)
        return cls(movie_ids, blocks, blocks.rdd.getNumPartitions())

    def user_counts(self) -> DataFrame:
        """Return `(user_id, n_ratings)`, as counted when the blocks were built."""
        return self.blocks.select("members").mapInArrow(_user_counts, _COUNTS_SCHEMA)

    def users(
        self,
        movies: np.ndarray,
        solver: LeastSquaresSolver,
        weights: PairWeights = PairWeights(),
    ) -> DataFrame:
        """Fit every user against fixed movie factors and return `(user_id, n_ratings, features)`."""
        broadcast_movies = self.blocks.sparkSession.sparkContext.broadcast(movies)
        return self.blocks.mapInArrow(
            partial(_user_vectors, broadcast_movies, solver, weights), _USERS_SCHEMA
        )

    def movie_sums(
        self,
        movies: np.ndarray,
        solver: LeastSquaresSolver,
        weights: PairWeights = PairWeights(),
    ) -> list[np.ndarray]:
        """Fit the users, then return each movie's count and terms, and one such row for all users.

        The sum of squared ratings is left at 0, since it affects the loss but not the solution.
        """
        broadcast_movies = self.blocks.sparkSession.sparkContext.broadcast(movies)
        shape = len(movies) + 1, 1 + solver.n_terms
        sum_partition = partial(_movie_sums, broadcast_movies, solver, weights)
        partial_sums = self.blocks.select("block").mapInArrow(
            sum_partition, _SUMS_SCHEMA
        )
        if self.n_tasks * len(movies) > MAX_BROADCAST_MOVIES:
            partial_sums = partial_sums.repartition("place").mapInArrow(
                partial(_merge_sums, shape), _SUMS_SCHEMA
            )
        return np.split(
            _accumulate_sums(shape, partial_sums.toArrow().to_batches()), [_ALL_USERS]
        )


class TrainingSet:
    """The `rating_sums` of each user-movie pair, materialized once and reused across fits.

    If `partial_sums` (rows that aggregate to `pairs`) is given, the blocks are built directly from
    it, and `pairs` is computed only for a join-based fit.
    """

    def __init__(self, pairs: DataFrame, partial_sums: DataFrame | None = None):
        self._spark = pairs.sparkSession
        self._pairs = materialize(pairs) if partial_sums is None else partial_sums
        self._histories = HistoryBlocks.of(self._pairs)
        if self._histories is None and partial_sums is not None:
            self._pairs = materialize(pairs)

    @classmethod
    def of_ratings(cls, ratings: DataFrame) -> Self:
        """Build a training set from all valid ratings. `ratings` is scanned several times.

        A single shuffle partitions the ratings into blocks. If a user is a hot key, their repeat
        ratings could make a block too large, so the ratings are aggregated by pair first.
        """
        valid_ratings = ratings.where(is_valid_rating()).select(*PAIR_KEYS, "rating")
        partial_sums = valid_ratings.withColumns(
            {"n_ratings": F.lit(1), "total": F.col("rating")}
        )
        return cls(
            rated_pairs(ratings),
            None if Spread(valid_ratings, "user_id").salt else partial_sums,
        )

    def rating_counts(self, key: str) -> DataFrame:
        """Return `n_ratings` grouped by `key`, either `user_id` or `movie_id`."""
        if key == "user_id" and self._histories is not None:
            return self._histories.user_counts()
        return self._pairs.groupBy(key).agg(F.sum("n_ratings").alias("n_ratings"))

    def fit(
        self, settings: Settings = Settings(), weights: PairWeights = PairWeights()
    ) -> FactorModel:
        """Fit a non-negative factor vector for every user and movie."""
        if self._histories is not None:
            factor_tables = self._fit_by_broadcast(settings, weights)
        elif self._pairs.isEmpty():
            factor_tables = [
                empty_frame(self._spark, SCHEMAS[f"{side}_factors"])
                for side in ("user", "movie")
            ]
        else:
            factor_tables = self._fit_by_joins(
                settings, _apply_weights(self._pairs, weights)
            )
        return FactorModel(*factor_tables, settings.n_factors)

    def _fit_by_broadcast(
        self, settings: Settings, weights: PairWeights
    ) -> list[DataFrame]:
        n_factors = settings.n_factors
        solver = LeastSquaresSolver(settings.n_factors, settings.regularisation)
        movie_ids = self._histories.movie_ids
        initial_movies = _start(
            self._spark.createDataFrame(pa.table({"movie_id": movie_ids})), settings
        ).toArrow()
        movie_factors = to_matrix(initial_movies.sort_by("movie_id")["features"])

        for _ in range(settings.iterations):
            previous_factors = movie_factors
            user_solver = replace(
                solver,
                background=settings.implicit * previous_factors.T @ previous_factors,
            )
            sums, global_sums = self._histories.movie_sums(
                previous_factors, user_solver, weights
            )
            user_gram = symmetric_from_upper(
                global_sums[:, 2 + n_factors :], n_factors
            )[0]
            movie_solver = replace(solver, background=settings.implicit * user_gram)
            movie_factors = movie_solver.minimise(sums[:, 0], sums[:, 1:])[0].astype(
                np.float64
            )

        users = materialize(
            self._histories.users(previous_factors, user_solver, weights).drop(
                "n_ratings"
            )
        )
        movies = pa.table(
            {
                "movie_id": movie_ids,
                "features": to_list_array(movie_factors.astype(np.float32)),
            }
        )
        return [users, materialize(self._spark.createDataFrame(movies).coalesce(1))]

    def _fit_by_joins(self, settings: Settings, pairs: DataFrame) -> list[DataFrame]:
        def build_solver(fixed_factors: DataFrame) -> LeastSquaresSolver:
            background = (
                gram_matrix(fixed_factors, settings.n_factors)
                if settings.implicit
                else 0.0
            )
            return LeastSquaresSolver(
                settings.n_factors, settings.regularisation, background
            )

        def solve_users(movies: DataFrame) -> DataFrame:
            fitted = fit_users(pairs, movies, build_solver(movies))
            return materialize(fitted.select("user_id", "features"))

        def update_movies(movies: DataFrame) -> DataFrame:
            users = solve_users(movies)
            equations = normal_equations(pairs, users, settings.n_factors)
            return solve(equations, build_solver(users)).select("movie_id", "features")

        movies = _start(pairs.select("movie_id").distinct(), settings)
        for _ in range(settings.iterations):
            previous_movies, movies = movies, materialize_with_cleanup(
                self._spark, partial(update_movies, movies)
            )
        return [solve_users(previous_movies), movies]


def rated_pairs(ratings: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
    """Aggregate valid ratings into `rating_sums` for each user-movie pair.

    If `ratings` is the result of a join, pass the source table of its user ids as `keys_from`.
    """
    valid_ratings = ratings.where(is_valid_rating()).select(*PAIR_KEYS, "rating")
    spread = Spread(valid_ratings if keys_from is None else keys_from, "user_id")
    return spread.totals(spread.deal(valid_ratings), "movie_id", **rating_sums())


def fit_ratings(ratings: DataFrame, settings: Settings = Settings()) -> FactorModel:
    """Fit a single model on all valid ratings."""
    return TrainingSet.of_ratings(ratings).fit(settings)


def _start(movies: DataFrame, settings: Settings) -> DataFrame:
    return movies.withColumn(
        "features", initial_factors("movie_id", settings.n_factors, settings.seed)
    )


def _apply_weights(pairs: DataFrame, weights: PairWeights) -> DataFrame:
    if weights == PairWeights():
        return pairs
    counts = materialize(pairs.groupBy("user_id").count())
    weighted_cols = {
        name: F.col(name)
        * F.when(F.col("count") > 1, multi_weight).otherwise(single_weight)
        for name, (multi_weight, single_weight) in weights._asdict().items()
    }
    return materialize(
        skew_join(pairs, counts, "user_id").withColumns(weighted_cols).drop("count")
    )


def _build_block(
    movie_ids: np.ndarray, pairs_per_step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if all(batch["movie_id"].null_count == len(batch) for batch in batches):
        return
    rows = pa.Table.from_batches(batches)
    pairs = rows.filter(rows["movie_id"].is_valid())
    anchors = rows.filter(rows["movie_id"].is_null())
    user_idx, user_ids = pd.factorize(pairs["user_id"].to_numpy())
    movie_idx = pd.Index(movie_ids).get_indexer(pairs["movie_id"].to_numpy())
    pair_idx, unique_pairs = pd.factorize(user_idx * len(movie_ids) + movie_idx)
    n_ratings, total = (
        np.bincount(pair_idx, pairs[name]) for name in ("n_ratings", "total")
    )
    block, row_idx = RatingBlock.of(
        *np.divmod(unique_pairs, len(movie_ids)),
        n_ratings + total * 1j,
        pd.Index(anchors["user_id"].to_numpy()).get_indexer(user_ids),
        to_matrix(anchors["anchor"]) if len(anchors) else np.empty(0),
        pairs_per_step,
    )
    counts = np.bincount(user_idx, pairs["n_ratings"]).astype(np.int64)
    members = pickle.dumps((user_ids, counts, row_idx))
    yield pa.record_batch({"block": [block.to_bytes()], "members": [members]})


def _user_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members in batch["members"]:
            user_ids, counts, _ = pickle.loads(members.as_py())
            yield pa.record_batch({"user_id": user_ids, "n_ratings": counts})


def _user_vectors(
    movies: Broadcast,
    solver: LeastSquaresSolver,
    weights: PairWeights,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized, members in zip(batch["block"], batch["members"], strict=True):
            block = RatingBlock.from_bytes(serialized.as_py())
            user_ids, _, row_idx = pickle.loads(members.as_py())
            counts, user_factors = block.fit_users(movies.value, solver, weights)
            columns = [
                user_ids,
                counts[row_idx].astype(np.int64),
                to_list_array(user_factors[row_idx]),
            ]
            yield pa.record_batch(columns, names=["user_id", "n_ratings", "features"])


def _movie_sums(
    movies: Broadcast,
    solver: LeastSquaresSolver,
    weights: PairWeights,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(movies.value) + 1, 1 + solver.n_terms))
    for batch in batches:
        for serialized in batch["block"]:
            block = RatingBlock.from_bytes(serialized.as_py())
            block.add_movie_sums(
                totals, block.fit_users(movies.value, solver, weights)[1], weights
            )
    yield _serialize_sums(totals)


def _merge_sums(
    shape: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _serialize_sums(_accumulate_sums(shape, batches))


def _serialize_sums(totals: np.ndarray) -> pa.RecordBatch:
    row_idx = np.flatnonzero(totals[:, 0])
    sums = pa.array([row.tobytes() for row in totals[row_idx]], pa.binary())
    return pa.record_batch({"place": row_idx, "sums": sums})


def _accumulate_sums(
    shape: tuple[int, int], batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    totals = np.zeros(shape)
    for batch in batches:
        sums = np.frombuffer(b"".join(batch["sums"].to_numpy(False)))
        flat_idx = batch["place"].to_numpy()[:, None] * shape[1] + np.arange(shape[1])
        np.add.at(totals.ravel(), flat_idx.ravel(), sums)
    return totals
