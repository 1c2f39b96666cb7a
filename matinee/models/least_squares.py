"""Fit non-negative user or movie factors while the other side's factors are held fixed.

The input has one row per user-movie pair, with the columns of `rating_sums`. The optimal vector
depends on the ratings only through a few sums, the normal equations.

The two sides need different query plans. A movie can have any number of raters, so Spark computes
its sums by partial aggregation. There are many users and each has at most one row per movie, so it
is cheaper to shuffle their rows than their sums, and each task aggregates them in a streaming pass.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.stars import PAIR_KEYS
from matinee.functions.vectors import to_list_array, to_matrix
from matinee.models.solver import (
    RATING_SUM_COLUMNS,
    LeastSquaresSolver,
    symmetric_from_upper,
)
from matinee.operators.joins import skew_join
from matinee.operators.partitioning import partition_count_for_rows


def rating_sums() -> dict[str, Column]:
    """Aggregate ratings into `RATING_SUM_COLUMNS`, a pair's sufficient statistics for fitting."""
    sums = [F.count("*"), F.sum(F.col("rating") * F.col("rating")), F.sum("rating")]
    return dict(zip(RATING_SUM_COLUMNS, sums, strict=True))


def initial_factors(key: str, n_factors: int, seed: int = 0) -> Column:
    """Return a positive initial vector, derived deterministically from the id and seed."""
    hashes = (
        F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(1000))
        for i in range(n_factors)
    )
    return F.array(*(((hash_value + 1) / 1000).cast("float") for hash_value in hashes))


def fit_users(
    pairs: DataFrame, movie_factors: DataFrame, solver: LeastSquaresSolver
) -> DataFrame:
    """Return `(user_id, n_ratings, features, loss)`, fitted on pairs whose movie has a vector.

    `pairs` is scanned several times.
    """
    output_schema = (
        "user_id bigint, n_ratings bigint, features array<float>, loss double"
    )
    return (
        skew_join(pairs, movie_factors.select("movie_id", "features"), "movie_id")
        .select("user_id", *RATING_SUM_COLUMNS, "features")
        .repartition(
            partition_count_for_rows(pairs.sparkSession, pairs.count()), "user_id"
        )
        .sortWithinPartitions("user_id")
        .mapInArrow(solver.fit_sorted_users, output_schema)
    )


def normal_equations(
    pairs: DataFrame, fixed_factors: DataFrame, n_factors: int
) -> DataFrame:
    """Return `(movie_id, n_ratings, terms)` given fixed user factors, or vice versa.

    Equations built from different pairs can be added element-wise.
    """
    join_key, group_key = (
        PAIR_KEYS if "user_id" in fixed_factors.columns else PAIR_KEYS[::-1]
    )
    x = _factor_expressions(n_factors)
    terms = sum_terms(
        ["squares"]
        + [f"total * {value}" for value in x]
        + [f"n_ratings * {a} * {b}" for a, b in combinations_with_replacement(x, 2)]
    )
    joined = skew_join(pairs, fixed_factors.select(join_key, "features"), join_key)
    return joined.groupBy(group_key).agg(F.sum("n_ratings").alias("n_ratings"), terms)


def solve(equations: DataFrame, solver: LeastSquaresSolver) -> DataFrame:
    """Solve each row's normal equations and add the solution as `features`."""

    @F.arrow_udf("array<float>")
    def best_vector(n_ratings: pa.Array, terms: pa.Array) -> pa.Array:
        return to_list_array(solver.minimise(n_ratings.to_numpy(), to_matrix(terms))[0])

    return equations.withColumn("features", best_vector("n_ratings", "terms"))


def gram_matrix(factors: DataFrame, n_factors: int) -> np.ndarray:
    """Return the `n_factors` by `n_factors` sum of `features * features'` over all rows."""
    products = [
        f"{a} * {b}"
        for a, b in combinations_with_replacement(_factor_expressions(n_factors), 2)
    ]
    gram_upper = [
        value or 0.0 for value in factors.agg(sum_terms(products)).first().terms
    ]
    return symmetric_from_upper(np.array([gram_upper]), n_factors)[0]


def _factor_expressions(n_factors: int) -> list[str]:
    return [f"CAST(features[{i}] AS DOUBLE)" for i in range(n_factors)]


def sum_terms(expressions: list[str]) -> Column:
    """Sum each SQL expression and return the results as the array column `terms`."""
    return F.expr(
        "array(" + ", ".join(f"sum({expr})" for expr in expressions) + ") AS terms"
    )
