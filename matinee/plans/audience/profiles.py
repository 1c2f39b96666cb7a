"""Per-user rating histories and genre preferences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.analysis.requests import get_requesting_users
from matinee.analysis.users import (
    get_candidate_movies,
    count_genres_by_user,
    get_rating_histories,
    compute_rating_tendencies,
)
from matinee.functions.stars import (
    PAIR_KEYS,
    POSITIVE_THRESHOLD,
    is_valid_rating,
    sum_if,
    tendency,
)
from matinee.functions.text import split_genres
from matinee.operators.joins import Spread, skew_join
from matinee.sources.dataset import Dataset


def user_tendency(
    spark: SparkSession, data_dir: str, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Classify each user who requested recommendations as tending to rate high or low."""
    data = Dataset(spark, data_dir)
    return compute_rating_tendencies(
        data.ratings, get_requesting_users(data.requests), threshold
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rating history of each user who requested recommendations."""
    data = Dataset(spark, data_dir)
    return get_rating_histories(
        data.ratings, data.movies, get_requesting_users(data.requests)
    )


def user_seed_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the `genres` values in each user's history and flag the seed for recommendations."""
    data = Dataset(spark, data_dir)
    return count_genres_by_user(data.ratings, data.movies)


def user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all unseen movies with the genres that each requesting user rates most often."""
    data = Dataset(spark, data_dir)
    return get_candidate_movies(
        data.ratings, data.movies, get_requesting_users(data.requests)
    )


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, share, mean rating and tendency per individual genre.

    `share` is relative to all of the user's valid ratings, so a user's shares need not sum to 1.
    """
    data = Dataset(spark, data_dir)
    ratings = data.ratings.filter(is_valid_rating()).select(*PAIR_KEYS, "rating")
    movie_genres = data.movies.select("movie_id", split_genres().alias("names"))
    # Every rating also counts under a null genre, which gives the user's total in the same pass.
    genre = F.explode_outer(F.array_append("names", None))
    spread = Spread(ratings, "user_id")
    genre_ratings = spread.deal(
        skew_join(ratings, movie_genres, "movie_id", "left")
    ).withColumn("genre", genre)
    genre_totals = spread.totals(
        genre_ratings, "genre", n_ratings=F.count("*"), total=F.sum("rating")
    )
    mean_rating = (F.col("total") / F.col("n_ratings")).alias("mean_rating")
    genre_stats = spread.gather(genre_totals).select(
        "user_id", "genre", "n_ratings", mean_rating
    )
    n_user_ratings = sum_if(F.isnull("genre"), "n_ratings").over(
        Window.partitionBy("user_id")
    )
    profiles = genre_stats.withColumns(
        {
            "share": F.col("n_ratings") / n_user_ratings,
            "tendency": tendency(F.col("mean_rating")),
        }
    )
    return profiles.filter(F.isnotnull("genre"))
