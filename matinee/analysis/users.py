"""User rating histories, rating tendencies and genre preferences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.stars import (
    PAIR_KEYS,
    POSITIVE_THRESHOLD,
    has_ids,
    has_rating,
    is_positive,
    is_valid_rating,
    tendency,
)
from matinee.operators.joins import Spread, skew_join
from matinee.operators.partitioning import shuffle_partition_count
from matinee.operators.ranking import first_per_group
from matinee.storage.scratch import materialize


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows whose `user_id` is in `users`."""
    return skew_join(df, users.select("user_id"), "user_id", "left_semi")


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Each `(user_id, movie_id)` with at least one positive rating, once."""
    return (
        ratings.filter(is_valid_rating() & is_positive()).select(*PAIR_KEYS).distinct()
    )


def compute_rating_tendencies(
    ratings: DataFrame, users: DataFrame, threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """Average each user's finite ratings and label the mean high or low; null if there are none."""
    user_ratings = filter_by_users(
        ratings.filter(has_rating()).select("user_id", "rating"), users
    )
    mean_ratings = user_ratings.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating")
    )
    tendency_label = tendency(F.col("mean_rating"), threshold)
    return users.join(mean_ratings, "user_id", "left").withColumn(
        "tendency", tendency_label
    )


def get_rating_histories(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return all ratings by `users`, with title and genres for movies in the catalogue."""
    user_ratings = filter_by_users(ratings.select(*PAIR_KEYS, "rating"), users)
    return skew_join(user_ratings, movies, "movie_id", "left").select(
        *PAIR_KEYS, "rating", "title", "genres"
    )


def count_genres_by_user(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `(user_id, genres, n_ratings, is_seed)` for each full `genres` string a user rated.

    Ratings of unknown movies are grouped under null `genres`, which is never chosen as the seed.
    """
    pairs = ratings.filter(F.col("user_id").isNotNull()).select(*PAIR_KEYS)
    with_genres = skew_join(
        pairs, movies.select("movie_id", "genres"), "movie_id", "left"
    )
    window = Window.partitionBy("user_id").orderBy(
        F.isnull("genres"), F.desc("n_ratings"), "genres"
    )
    is_seed = (F.row_number().over(window) == 1) & F.col("genres").isNotNull()
    return _count_genres(with_genres, pairs).withColumn("is_seed", is_seed)


def get_seen_with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `(user_id, movie_id, genres)` per ratings row of a movie with genres, even if unrated."""
    movie_genres = movies.filter(F.col("genres").isNotNull()).select(
        "movie_id", "genres"
    )
    return skew_join(
        ratings.filter(has_ids()).select(*PAIR_KEYS), movie_genres, "movie_id"
    )


def get_seed_genres(seen: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
    """Return `(user_id, genres)` for each user's most-rated genres, breaking ties lexicographically.

    If `seen` is the result of a join, pass the source table of its user ids as `keys_from`.
    """
    genre_counts = _count_genres(seen, seen if keys_from is None else keys_from)
    seed_genres = first_per_group(
        genre_counts, ["user_id"], [F.desc("n_ratings"), "genres"]
    )
    return seed_genres.select("user_id", "genres")


def get_candidate_movies(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Every `(user_id, movie_id)` where the movie has the user's seed genres and is unseen."""
    seen = materialize(
        get_seen_with_genres(filter_by_users(ratings.select(*PAIR_KEYS), users), movies)
    )
    seed_genres = materialize(get_seed_genres(seen))
    seen_in_seed = skew_join(
        seen, seed_genres, ["user_id", "genres"], "left_semi"
    ).select(*PAIR_KEYS)
    repartitioned = seed_genres.repartition(
        shuffle_partition_count(seed_genres.sparkSession), "user_id"
    )
    candidates = skew_join(
        repartitioned, movies.select("movie_id", "genres"), "genres"
    ).select(*PAIR_KEYS)
    return candidates.join(seen_in_seed.distinct(), PAIR_KEYS, "left_anti")


def _count_genres(df: DataFrame, keys_from: DataFrame) -> DataFrame:
    spread = Spread(keys_from, "user_id")
    return spread.gather(
        spread.totals(spread.deal(df), "genres", n_ratings=F.count("*"))
    )
