"""Train, evaluate and tune the non-negative matrix factorisation model of ratings."""

from dataclasses import asdict
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import DEFAULT_TOP_K, with_sample_tags
from matinee.analysis.recommend import recommendations
from matinee.analysis.requests import get_requesting_users
from matinee.functions.dates import is_at_or_after
from matinee.functions.stars import PAIR_KEYS, is_valid_rating
from matinee.models.factors import (
    N_FACTORS,
    REGULARISATION,
    FactorModel,
    union_users_and_movies,
    prediction_error,
    score_models,
)
from matinee.models.least_squares import fit_users
from matinee.models.solver import LeastSquaresSolver
from matinee.models.training import Settings, TrainingSet, fit_ratings, rated_pairs
from matinee.operators.joins import Spread, skew_join
from matinee.session import run_concurrently
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize
from matinee.storage.tables import Output

HELD_OUT_FROM = "2024-01-01"
FACTOR_CHOICES = (5, 10)
REGULARISATION_CHOICES = (0.03, 0.1, 0.3)


def train_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_factors: int = N_FACTORS,
    regularisation: float = REGULARISATION,
) -> DataFrame:
    """Train the factor model on all valid ratings and save it keyed by the original ids.

    The model is written to `rating_model` in the output folder and can be read with
    `FactorModel.load`. Returns the reloaded user and movie vectors with their rating counts.
    """
    settings = Settings(n_factors, regularisation)
    training = TrainingSet.of_ratings(Dataset(spark, data_dir).ratings)
    path = Output(spark, output_dir).path("rating_model")
    training.fit(settings).save(path, asdict(settings))
    model = FactorModel.load(spark, path)
    partition_by_user = Spread(model.users, "user_id").gather
    return union_users_and_movies(
        partition_by_user(training.rating_counts("user_id")).join(
            partition_by_user(model.users), "user_id"
        ),
        training.rating_counts("movie_id").join(model.movies, "movie_id"),
    )


def user_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Train the model and recommend `k` unseen movies from each requesting user's preferred genres.

    If `model_dir` is set, load the saved model instead of training one.
    """
    data = Dataset(spark, data_dir)
    model = (
        FactorModel.load(spark, model_dir) if model_dir else fit_ratings(data.ratings)
    )
    movies = materialize(with_sample_tags(data.movies, data.tags))
    return recommendations(
        model, data.ratings, movies, get_requesting_users(data.requests), k
    )


def model_quality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the model and report its training RMSE and MAE.

    If `model_dir` is set, evaluate the saved model instead, on the ratings it can score.
    """
    ratings = Dataset(spark, data_dir).ratings
    model = FactorModel.load(spark, model_dir) if model_dir else fit_ratings(ratings)
    return model.errors(ratings).toDF("n", "train_rmse", "train_mae")


def holdout_predictions(
    spark: SparkSession, data_dir: str, held_out_from: str = HELD_OUT_FROM
) -> DataFrame:
    """Train on a time-based split and score the holdout, excluding cold-start users and movies."""
    ratings = Dataset(spark, data_dir).ratings.filter(is_valid_rating())
    is_held_out = is_at_or_after("rated_at", held_out_from)
    return fit_ratings(ratings.filter(~is_held_out)).score(ratings.filter(is_held_out))


def tune_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: str = HELD_OUT_FROM,
    parallel_fits: int = 3,
) -> DataFrame:
    """Grid search the number of factors and the regularisation, selecting by holdout RMSE.

    Ratings from `held_out_from` onwards are held out of training. The best model and its settings
    are saved to `best_rating_model` in the output folder. Returns one row per combination.
    """
    ratings = Dataset(spark, data_dir).ratings.filter(is_valid_rating())
    ratings = ratings.select(
        *PAIR_KEYS, "rating", is_at_or_after("rated_at", held_out_from).alias("is_test")
    )
    training = TrainingSet.of_ratings(ratings.filter(~F.col("is_test")))
    grid = [
        Settings(*params) for params in product(FACTOR_CHOICES, REGULARISATION_CHOICES)
    ]

    models = run_concurrently(spark, training.fit, grid, parallel_fits)
    trials = materialize(
        _compute_train_test_errors(score_models(models, ratings), grid)
    )
    best_trial = trials.orderBy(
        F.asc_nulls_last("test_rmse"), "n_factors", "regularisation"
    ).first()
    best_settings = Settings(best_trial.n_factors, best_trial.regularisation)
    models[grid.index(best_settings)].save(
        Output(spark, output_dir).path("best_rating_model"),
        asdict(best_settings) | best_trial.asDict(),
    )
    return trials.withColumn(
        "is_best",
        (F.col("n_factors") == best_settings.n_factors)
        & (F.col("regularisation") == best_settings.regularisation),
    )


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regularisation: float = REGULARISATION,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit factor vectors for users missing from the stored model, keeping existing vectors fixed.

    Writes both existing and new vectors to `user_factors` in the output folder. Returns the new
    vectors with their loss.
    """
    data = Dataset(spark, data_dir)
    model = FactorModel.stored_in(data, model_dir)
    ratings = data.ratings.filter(is_valid_rating()).select(*PAIR_KEYS, "rating")
    new_user_ratings = skew_join(
        ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    pairs = materialize(rated_pairs(new_user_ratings, keys_from=ratings))
    new_factors = materialize(
        fit_users(
            pairs, model.movies, LeastSquaresSolver(model.n_factors, regularisation)
        )
    )
    all_factors = model.users.unionByName(new_factors.select("user_id", "features"))
    Output(spark, output_dir).table("user_factors").replace(all_factors)
    return new_factors


def _compute_train_test_errors(scored: DataFrame, grid: list[Settings]) -> DataFrame:
    is_test = F.col("is_test")
    squared_error = prediction_error() * prediction_error()
    errors = scored.select("model", "is_test", squared_error.alias("squared")).groupBy(
        "model"
    )
    errors = errors.agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.sqrt(F.avg(F.when(~is_test, F.col("squared")))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(is_test, F.col("squared")))).alias("test_rmse"),
    )
    grid_columns = {
        "model": pa.array(range(len(grid)), pa.int32()),
        "n_factors": pa.array([settings.n_factors for settings in grid], pa.int32()),
        "regularisation": [settings.regularisation for settings in grid],
    }
    trials = scored.sparkSession.createDataFrame(pa.table(grid_columns)).join(
        errors, "model", "left"
    )
    return trials.fillna(0, ["n_train", "n_test"]).drop("model")
