"""Recommendations from the stored model, with a popularity fallback for cold-start users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import DEFAULT_TOP_K, with_sample_tags
from matinee.analysis.recommend import (
    recommendations,
    recommend_new_viewers,
    recommend_unseen_movies,
)
from matinee.analysis.requests import get_requesting_users
from matinee.analysis.reviews import review_counts
from matinee.models.factors import FactorModel
from matinee.operators.joins import skew_join
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize
from matinee.storage.tables import Output


def stored_model_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend `k` unseen movies from each requesting user's usual genres, without retraining."""
    data = Dataset(spark, data_dir)
    movies = materialize(with_sample_tags(data.movies, data.tags))
    users = get_requesting_users(data.requests)
    return recommendations(
        FactorModel.stored_in(data, model_dir), data.ratings, movies, users, k
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the top `k` unseen movies from the full catalogue for every user in the model.

    Each run overwrites the `recommendations` table in the output directory.
    """
    data = Dataset(spark, data_dir)
    user_recs = recommend_unseen_movies(
        FactorModel.stored_in(data, model_dir), data.ratings, data.movies, k
    )
    return Output(spark, output_dir).table("recommendations").replace(user_recs)


def movie_target_users(
    spark: SparkSession, data_dir: str, k: int = 20, model_dir: str | None = None
) -> DataFrame:
    """Return each movie's top `k` users by predicted rating, excluding users who have rated it."""
    data = Dataset(spark, data_dir)
    return recommend_new_viewers(
        FactorModel.stored_in(data, model_dir), data.ratings, data.movies, k
    )


def cold_user_fallback(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend the `k` most popular unseen movies to each requesting cold-start user.

    Popularity is expressed as a single-factor model: each user's factor is 1 and each movie's is
    its positive review count. This reuses the standard top-k search, which excludes seen movies
    regardless of the size of a user's history.
    """
    data = Dataset(spark, data_dir)
    known_users = FactorModel.stored_in(data, model_dir).users
    cold_users = materialize(
        get_requesting_users(data.requests).join(known_users, "user_id", "left_anti")
    )
    candidates = materialize(
        data.movies.join(review_counts(data.ratings, data.tags), "movie_id")
        .filter(F.col("positive_count") > 0)
        .select("movie_id", "title", "positive_count")
    )
    popularity_model = FactorModel(
        cold_users.withColumn("features", F.array(F.lit(1.0))),
        candidates.select(
            "movie_id", F.array(F.col("positive_count") * 1.0).alias("features")
        ),
        n_factors=1,
    )
    user_recs = materialize(
        recommend_unseen_movies(popularity_model, data.ratings, data.movies, k)
    )
    return skew_join(user_recs, candidates, "movie_id").select(
        "user_id", "rank", *candidates.columns
    )
