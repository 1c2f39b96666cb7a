"""Evaluate the stored model's coverage, prediction error and recommendation quality."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import DEFAULT_TOP_K, explode_movie_genres
from matinee.analysis.recommend import SeedGenreRecommender
from matinee.analysis.users import filter_by_users
from matinee.functions.dates import is_at_or_after
from matinee.functions.stars import (
    PAIR_KEYS,
    has_ids,
    has_rating,
    is_positive,
    is_valid_rating,
)
from matinee.models.factors import FactorModel, error_sums, error_metrics_from_sums
from matinee.operators.joins import Spread, skew_join
from matinee.operators.totals import totals_by
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize


def score_rated_pairs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a rating for each rated user-movie pair, dropping cold-start pairs."""
    data = Dataset(spark, data_dir)
    pairs = data.ratings.filter(has_ids()).select(*PAIR_KEYS).distinct()
    return FactorModel.stored_in(data, model_dir).score(pairs)


def stored_model_error(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's error on all ratings, per genre and overall (null genre)."""
    data = Dataset(spark, data_dir)
    ratings = data.ratings.filter(is_valid_rating()).select(*PAIR_KEYS, "rating")
    scored = FactorModel.stored_in(data, model_dir).score(ratings)
    by_movie = materialize(scored.groupBy("movie_id").agg(*error_sums()))
    by_genre = by_movie.join(explode_movie_genres(data.movies), "movie_id").drop(
        "movie_id"
    )
    totals = totals_by(by_genre, "genre").unionByName(
        totals_by(by_movie.drop("movie_id")), allowMissingColumns=True
    )
    return totals.select(
        "genre", F.zeroifnull("n_scored").alias("n"), *error_metrics_from_sums()
    )


def cold_start_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count ratings, users and movies by cold-start status in the stored model."""
    data = Dataset(spark, data_dir)
    model = FactorModel.stored_in(data, model_dir)
    pairs = rated_pairs = data.ratings.filter(is_valid_rating()).select(*PAIR_KEYS)
    for key, factors in (("user_id", model.users), ("movie_id", model.movies)):
        known_ids = factors.select(key, F.lit(True).alias(f"has_{key}"))
        pairs = skew_join(pairs, known_ids, key, "left", keys_from=rated_pairs)
    status = (
        F.when(F.col("has_user_id") & F.col("has_movie_id"), "warm")
        .when(F.col("has_movie_id"), "cold_user")
        .when(F.col("has_user_id"), "cold_movie")
        .otherwise("cold_both")
    )
    pairs = pairs.select(*PAIR_KEYS, status.alias("status"))
    # Two distinct counts in one aggregation would shuffle all users to a fixed number of tasks.
    salting = Spread(rated_pairs, "user_id")
    by_user = salting.totals(salting.deal(pairs), "status", n_ratings=F.count("*"))
    user_counts = by_user.groupBy("status").agg(
        F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
        F.count("*").alias("n_users"),
    )
    movie_counts = pairs.groupBy("status").agg(
        F.count_distinct("movie_id").alias("n_movies")
    )
    return user_counts.join(movie_counts, "status")


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    model_dir: str | None = None,
) -> DataFrame:
    """Count the users for whom each movie is eligible, recommended and ranked first."""
    data = Dataset(spark, data_dir)
    recommender = SeedGenreRecommender(
        FactorModel.stored_in(data, model_dir), data.ratings, data.movies
    )
    exposure = (
        recommender.top_movies(k)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_recommended"),
            F.count_if(F.col("rank") == 1).alias("n_first"),
        )
    )
    movies = data.movies.select("movie_id").join(
        recommender.eligible_users(), "movie_id", "left"
    )
    return movies.join(exposure, "movie_id", "left").fillna(0)


def recommendation_hit_rate(
    spark: SparkSession,
    data_dir: str,
    holdout_start: str = "2024-01-01",
    k: int = DEFAULT_TOP_K,
    model_dir: str | None = None,
) -> DataFrame:
    """Backtest the stored model's recommendations, reporting hits and NDCG per user.

    Recommendations use the ratings before `holdout_start`. A movie is relevant if the user had not
    rated it by then and rated it positively afterwards. Returns one row for each user in the model
    with at least one relevant movie.
    """
    data = Dataset(spark, data_dir)
    model = FactorModel.stored_in(data, model_dir)
    is_holdout = is_at_or_after("rated_at", holdout_start)
    relevant = materialize(
        filter_by_users(data.ratings.filter(has_ids()), model.users)
        .groupBy(*PAIR_KEYS)
        .agg(
            (F.bool_and(is_holdout) & F.bool_or(has_rating() & is_positive())).alias(
                "is_hit"
            )
        )
        .filter("is_hit")
    )
    users = relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))

    user_recs = SeedGenreRecommender(
        model, data.ratings.filter(~is_holdout), data.movies, users
    ).top_movies(k)
    hit_stats = (
        user_recs.join(relevant, PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("n_listed"),
            F.count("is_hit").cast("int").alias("hits"),
            F.sum(F.when(F.col("is_hit"), 1 / F.log2(F.col("rank") + 1))).alias("gain"),
        )
    )
    ideal_dcg_values = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(
        ideal_dcg_values, F.least("n_relevant", F.lit(k)).cast("int")
    )
    user_metrics = users.join(hit_stats, "user_id", "left").fillna(0)
    return user_metrics.withColumn("ndcg", F.col("gain") / ideal_dcg).drop("gain")
