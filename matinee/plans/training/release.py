"""Release a model together with its recommendations and error metrics."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import DEFAULT_TOP_K
from matinee.analysis.recommend import SeedGenreRecommender
from matinee.functions.stars import PAIR_KEYS, is_valid_rating
from matinee.models.factors import (
    FactorModel,
    union_users_and_movies,
    error_sums,
    error_metrics_from_sums,
)
from matinee.models.training import Settings, fit_ratings
from matinee.operators.ranking import collect_list_by_rank
from matinee.operators.totals import totals_by
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize
from matinee.storage.tables import Output


def release_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Train and save a model, then publish its error metrics and recommendations for all users.

    The model is saved to `rating_model` in the output folder, which any stored-model job accepts as
    `model_dir`. If `model_dir` is set here, that model is loaded and training is skipped. Writes
    the `released_recommendations` and `released_errors` tables. Returns one row per user, one per
    movie and one for the model overall.
    """
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    if not model_dir:
        model_dir = output.path("rating_model")
        fit_ratings(data.ratings).save(model_dir, asdict(Settings()))
    model = FactorModel.load(spark, model_dir)

    ranked, errors = output.replace_tables(
        released_recommendations=SeedGenreRecommender(
            model, data.ratings, data.movies
        ).top_movies(k),
        released_errors=_errors(model, data.ratings),
    )
    recs_by_user = ranked.groupBy(F.col("user_id").alias("id")).agg(
        collect_list_by_rank("movie_id").alias("list")
    )
    recommended = F.when(F.col("side") == "user", F.coalesce("list", F.array()))
    return (
        errors.join(
            union_users_and_movies(model.users, model.movies), ["side", "id"], "left"
        )
        .join(recs_by_user, "id", "left")
        .withColumn("recommended", recommended)
        .select("side", "id", "n_ratings", "features", "rmse", "mae", "recommended")
    )


def _errors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    scored = model.score(
        ratings.filter(is_valid_rating()).select(*PAIR_KEYS, "rating"),
        keep_unknown=True,
    )
    sums = materialize(
        scored.groupingSets([["user_id"], ["movie_id"]], *PAIR_KEYS)
        .agg(F.count("*").alias("n_ratings"), *error_sums())
        .withColumn("side", F.when(F.isnull("movie_id"), "user").otherwise("movie"))
        .withColumn("id", F.coalesce(*PAIR_KEYS))
        .drop(*PAIR_KEYS)
    )
    overall = totals_by(sums.filter(F.col("side") == "movie").drop("side", "id"))
    combined = sums.unionByName(
        overall.withColumn("side", F.lit("model")), allowMissingColumns=True
    )
    return combined.fillna(0, "n_ratings").select(
        "side", "id", "n_ratings", *error_metrics_from_sums()
    )
