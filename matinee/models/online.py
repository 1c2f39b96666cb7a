"""A factor model that is updated incrementally from new ratings.

An update refits the users with new ratings, each from their full history, and the movies in those
histories. A movie's history is too large to rescan, so its normal equations are stored: the
refitted users' old contribution is subtracted and their new one is added. Each refit is therefore
exact for all ratings so far, while its joins and aggregations cover only the users in the update.

What the initial model learned is preserved in one of two ways. Its training ratings can be passed
as history. Otherwise each of its vectors becomes an anchor (a prior), with a penalty of
`ANCHOR_WEIGHT` times the squared distance from it, comparable to six ratings in that direction.
"""

from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.stars import PAIR_KEYS, is_valid_rating
from matinee.functions.vectors import to_list_array, to_matrix
from matinee.models.factors import (
    N_FACTORS,
    REGULARISATION,
    FactorModel,
    union_users_and_movies,
    rmse,
)
from matinee.models.least_squares import initial_factors, normal_equations, solve
from matinee.models.solver import RATING_SUM_COLUMNS, LeastSquaresSolver
from matinee.models.training import HistoryBlocks, rated_pairs
from matinee.operators.joins import Spread, skew_join
from matinee.operators.totals import totals_by
from matinee.storage.scratch import materialize
from matinee.storage.tables import Output

ALS_ITERATIONS = 2
ANCHOR_WEIGHT = 20.0

_VECTOR_SCHEMA = "version int, n_ratings bigint, features array<float>"


class OnlineModel:
    """A versioned model stored under one path. Writing the movies table commits a version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_factors: int = N_FACTORS,
        regularisation: float = REGULARISATION,
    ):
        folder = Output(spark, path)
        self._solver = LeastSquaresSolver(
            n_factors, regularisation, anchor_weight=ANCHOR_WEIGHT
        )
        self._pairs = folder.keyed_table(
            "rated_pairs",
            "user_id bigint, movie_id bigint, n_ratings bigint, squares double, total double",
            PAIR_KEYS,
            "user_id",
        )
        self._errors = folder.table(
            "errors", "version int, n_scored bigint, rmse_before double"
        )
        self._users = folder.keyed_table(
            "users",
            f"user_id bigint, {_VECTOR_SCHEMA}, anchor array<float>",
            ["user_id"],
            "user_id",
        )
        self._movies = folder.keyed_table(
            "movies",
            f"movie_id bigint, {_VECTOR_SCHEMA}, terms array<double>",
            ["movie_id"],
        )

    def start_from(self, model: FactorModel, history: DataFrame | None = None) -> None:
        """Publish a model and any training history as version 0. No-op if already initialised."""
        if self._movies.exists():
            return
        initial_cols = {
            "version": F.lit(0),
            "n_ratings": F.lit(0),
            "anchor": F.col("features"),
        }
        users, movies = (
            df.withColumns(initial_cols) for df in (model.users, model.movies)
        )
        if history is None:
            movies = movies.withColumn("terms", self._anchor_terms())
        else:
            pairs = self._pairs.upsert(
                rated_pairs(model.score(history), keys_from=history), 0
            )
            counts = totals_by(pairs.select("user_id", "n_ratings"), "user_id")
            equations = normal_equations(pairs, model.users, model.n_factors)
            users = users.drop("n_ratings").join(counts, "user_id", "left")
            users = users.withColumn("anchor", F.lit(None))
            movies = movies.drop("n_ratings").join(equations, "movie_id", "left")
        self._users.upsert(users.fillna(0, "n_ratings"), 0)
        self._movies.upsert(movies.fillna(0, "n_ratings"), 0)

    def current(self) -> FactorModel:
        """Return the latest committed version for scoring."""
        users, movies = self._published()
        return FactorModel(
            users.select("user_id", "features"),
            movies.select("movie_id", "features"),
            self._solver.n_factors,
        )

    def vectors(self) -> DataFrame:
        """Return `(side, id, version, n_ratings, features)` for the latest committed version."""
        users, movies = self._published()
        return union_users_and_movies(users.drop("anchor"), movies.drop("terms"))

    def errors(self) -> DataFrame:
        """Return each version's error on its new ratings, measured before training on them."""
        return self._errors.read(before=self._movies.versions.next_number())

    def learn(self, ratings: DataFrame, version: int) -> None:
        """Update the model with `ratings` and publish it as `version`. No-op on replay."""
        if self._movies.is_replay(version):
            return
        ratings = ratings.filter(is_valid_rating()).select(*PAIR_KEYS, "rating")
        new_pairs = materialize(rated_pairs(ratings))
        user_ids = materialize(new_pairs.select("user_id").distinct())
        existing_users, existing_pairs = (
            materialize(
                skew_join(
                    table.near(user_ids, version), user_ids, "user_id", "left_semi"
                )
            )
            for table in (self._users, self._pairs)
        )
        previous_model = replace(
            self.current(), users=existing_users.select("user_id", "features")
        )
        metrics = previous_model.score(ratings).agg(
            F.lit(version), F.count("*"), rmse()
        )
        self._errors.replace(self._errors.read(before=version).union(metrics), version)

        history = self._pairs.upsert(
            _merge_movie_sums(existing_pairs, new_pairs), version
        )
        anchors = existing_users.select("user_id", "anchor")
        base_movies = materialize(
            self._movies_without(existing_pairs, existing_users, history)
        )
        blocks = HistoryBlocks.of(history, anchors)
        if blocks is None:
            base_users = user_ids.join(anchors, "user_id", "left")
            users, movies = self._sweep_by_joins(history, base_users, base_movies)
        else:
            users, movies = self._sweep_by_broadcast(history, blocks, base_movies)
            users = (
                Spread(user_ids, "user_id")
                .gather(users)
                .join(anchors, "user_id", "left")
            )
        self._users.upsert(users.withColumn("version", F.lit(version)), version)
        self._movies.upsert(movies.withColumn("version", F.lit(version)), version)

    def _sweep_by_joins(
        self, history: DataFrame, base_users: DataFrame, base_movies: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        base_users = base_users.withColumns(
            {"n_ratings": F.lit(0), "terms": self._anchor_terms()}
        )
        movies = base_movies
        for _ in range(ALS_ITERATIONS):
            users = solve(self._plus(base_users, history, movies), self._solver)
            users = materialize(users.drop("terms"))
            movies = materialize(
                solve(self._plus(base_movies, history, users), self._solver)
            )
        return users, movies

    def _sweep_by_broadcast(
        self, history: DataFrame, blocks: HistoryBlocks, base_movies: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run the same ALS steps when the movies fit in a broadcast, shuffling only their sums."""
        squares = totals_by(history.select("movie_id", "squares"), "movie_id").toArrow()
        movies = base_movies
        for _ in range(ALS_ITERATIONS):
            factor_table = (
                movies.select("movie_id", "features").toArrow().sort_by("movie_id")
            )
            movie_factors = to_matrix(factor_table["features"])
            sums, _ = blocks.movie_sums(movie_factors, self._solver)
            sums[:, 1] = squares.sort_by("movie_id")["squares"]
            columns = [
                blocks.movie_ids,
                sums[:, 0].astype(np.int64),
                to_list_array(sums[:, 1:]),
            ]
            contribution = pa.table(columns, names=["movie_id", "n_ratings", "terms"])
            equations = _add_contribution(
                base_movies, history.sparkSession.createDataFrame(contribution)
            )
            movies = materialize(solve(equations, self._solver))
        return blocks.users(movie_factors, self._solver), movies

    def _published(self) -> tuple[DataFrame, DataFrame]:
        next_version = self._movies.versions.next_number()
        return self._users.read(before=next_version), self._movies.read(
            before=next_version
        )

    def _anchor_terms(self) -> Column:
        """Return the normal equation terms of the `anchor` penalty, or null if there is no anchor."""
        factor_indices = range(self._solver.n_factors)
        rhs = (ANCHOR_WEIGHT * F.col("anchor")[i] for i in factor_indices)
        triu_idx = combinations_with_replacement(factor_indices, 2)
        gram_upper = (
            F.lit(ANCHOR_WEIGHT * (row == column)) for row, column in triu_idx
        )
        return F.when(F.isnotnull("anchor"), F.array(F.lit(0.0), *rhs, *gram_upper))

    def _movies_without(
        self, existing_pairs: DataFrame, users: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Return the movies in `pairs`, with `existing_pairs` subtracted from their equations.

        Movies without a stored vector get an initial one.
        """
        _, movies = self._published()
        affected_movies = (
            pairs.select("movie_id").distinct().join(movies, "movie_id", "left")
        )
        initial_features = F.coalesce(
            "features", initial_factors("movie_id", self._solver.n_factors)
        )
        negated_pairs = existing_pairs.withColumns(
            {name: -F.col(name) for name in RATING_SUM_COLUMNS}
        )
        return self._plus(
            affected_movies.withColumn("features", initial_features),
            negated_pairs,
            users,
        )

    def _plus(
        self, side: DataFrame, pairs: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        """Add the contribution of `pairs` to the user or movie normal equations in `side`."""
        return _add_contribution(
            side, normal_equations(pairs, fixed_factors, self._solver.n_factors)
        )


def _merge_movie_sums(existing_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    if existing_pairs.isEmpty():
        return new_pairs
    all_pairs = existing_pairs.unionByName(new_pairs)
    spread = Spread(all_pairs, "user_id")
    sums = {name: F.sum(name) for name in RATING_SUM_COLUMNS}
    return spread.totals(spread.deal(all_pairs), "movie_id", **sums)


def _add_contribution(side: DataFrame, share: DataFrame) -> DataFrame:
    join_key = share.columns[0]
    summed_terms = F.zip_with("terms", "added", lambda term, delta: term + delta)
    updated_cols = {
        "n_ratings": F.zeroifnull("n_ratings") + F.zeroifnull("n"),
        "terms": F.coalesce(summed_terms, "terms", "added"),
    }
    joined = side.join(share.toDF(join_key, "n", "added"), join_key, "left")
    return joined.withColumns(updated_cols).drop("n", "added")
