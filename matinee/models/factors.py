"""A matrix factorisation model stored as two factor tables, with scoring and error metrics."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.stars import PAIR_KEYS, is_valid_rating
from matinee.functions.vectors import dot
from matinee.operators.joins import Spread, skew_join
from matinee.operators.partitioning import explode_block_ids
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize
from matinee.storage.versions import VersionStore

N_FACTORS = 10
REGULARISATION = 0.1


@dataclass(frozen=True)
class FactorModel:
    """Factor tables `(user_id, features)` and `(movie_id, features)`, scored by dot product."""

    users: DataFrame
    movies: DataFrame
    n_factors: int = N_FACTORS

    @classmethod
    def stored_in(cls, dataset: Dataset, model_dir: str | None = None) -> Self:
        """Load the model from `model_dir` if given, otherwise from the dataset's factor tables."""
        if model_dir:
            return cls.load(dataset.spark, model_dir)
        movies = dataset.table("movie_factors")
        (n_factors,) = movies.select(F.size("features")).first() or [N_FACTORS]
        return cls(dataset.table("user_factors"), movies, n_factors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved under `path`."""
        return cls.stored_in(Dataset(spark, VersionStore(spark, path).latest().path))

    def save(self, path: str, settings: Mapping[str, object] | None = None) -> None:
        """Publish both tables and the settings as one new version under `path`."""
        metadata = {**(settings or {}), "n_factors": self.n_factors}
        with VersionStore(self.users.sparkSession, path).publish(
            metadata
        ) as version_dir:
            self.users.write.parquet(f"{version_dir}/user_factors.parquet")
            self.movies.write.parquet(f"{version_dir}/movie_factors.parquet")

    def score(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped `prediction` column.

        Pairs missing either vector are dropped, or get null if `keep_unknown` is set.
        """
        return score_models([self], pairs, keep_unknown, "_model").drop("_model")

    def errors(self, ratings: DataFrame) -> DataFrame:
        """Return one row of `(n, rmse, mae)` over the valid ratings that the model can score."""
        scored = self.score(
            ratings.filter(is_valid_rating()).select(*PAIR_KEYS, "rating")
        )
        return scored.agg(
            F.count("*").alias("n"), rmse().alias("rmse"), mae().alias("mae")
        )


def score_models(
    models: Sequence[FactorModel],
    pairs: DataFrame,
    keep_unknown: bool = False,
    model_col: str = "model",
) -> DataFrame:
    """Return one row per pair and model, with an unclipped `prediction`.

    `model_col` holds the zero-based model index. The pairs are joined only once. A user or movie
    is treated as unknown unless every model has its vector.
    """

    def join_factors(key: str, factor_tables: list[DataFrame]) -> DataFrame:
        renamed = [
            df.withColumnRenamed("features", f"_{key}_{i}")
            for i, df in enumerate(factor_tables)
        ]
        if len(renamed) == 1:
            return renamed[0]
        partitioned = map(Spread(factor_tables[0], key).gather, renamed)
        return materialize(
            reduce(lambda left, right: left.join(right, key), partitioned)
        )

    def select_by_model(values: Iterable[Column | int]) -> Column:
        return F.coalesce(
            *(F.when(F.col(model_col) == i, value) for i, value in enumerate(values))
        )

    how = "left" if keep_unknown else "inner"
    users = join_factors("user_id", [model.users for model in models])
    movies = join_factors("movie_id", [model.movies for model in models])
    with_users = skew_join(pairs, users, "user_id", how)
    joined = skew_join(with_users, movies, "movie_id", how, keys_from=pairs)
    ranks = [model.n_factors for model in models]
    exploded = joined.withColumn(
        model_col, explode_block_ids(len(models)) if len(models) > 1 else F.lit(0)
    )
    feature_cols = {
        f"{side}_features": select_by_model(
            F.col(f"_{side}_id_{i}") for i in range(len(models))
        )
        for side in ("user", "movie")
    }
    dot_products = (
        F.when(select_by_model(ranks) == rank, dot(*feature_cols, rank))
        for rank in set(ranks)
    )
    return exploded.withColumns(feature_cols).select(
        *pairs.columns, model_col, F.coalesce(*dot_products).alias("prediction")
    )


def load_settings(spark: SparkSession, path: str) -> dict:
    """Load the settings saved with the latest model version under `path`."""
    versions = VersionStore(spark, path)
    return versions.description(versions.latest())


def prediction_error() -> Column:
    """Return the signed error of a scored row: prediction minus rating."""
    return F.col("prediction") - F.col("rating")


def rmse() -> Column:
    """Aggregate scored ratings into their root mean squared error."""
    return F.sqrt(F.avg(prediction_error() * prediction_error()))


def mae() -> Column:
    """Aggregate scored ratings into their mean absolute error."""
    return F.avg(F.abs(prediction_error()))


def error_sums() -> list[Column]:
    """Aggregate scored ratings into the additive totals `n_scored`, `squared` and `absolute`."""
    return [
        F.count("prediction").alias("n_scored"),
        F.sum(prediction_error() * prediction_error()).alias("squared"),
        F.sum(F.abs(prediction_error())).alias("absolute"),
    ]


def error_metrics_from_sums() -> list[Column]:
    """Compute `rmse` and `mae` from the `error_sums` columns; null where nothing was scored."""
    return [
        F.sqrt(F.try_divide("squared", "n_scored")).alias("rmse"),
        F.try_divide("absolute", "n_scored").alias("mae"),
    ]


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a user table and a movie table, replacing their id columns with `side` and `id`."""

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        other_cols = [name for name in df.columns if name != f"{side}_id"]
        return df.select(
            F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), *other_cols
        )

    return tag_side(users, "user").unionByName(tag_side(movies, "movie"))
