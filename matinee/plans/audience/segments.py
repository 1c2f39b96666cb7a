"""K-means segmentation of active users by genre profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matinee.analysis.catalogue import filter_to_catalogue, explode_movie_genres
from matinee.functions.stars import PAIR_KEYS, has_ids
from matinee.operators.joins import skew_join
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize, materialize_with_count
from matinee.storage.tables import empty_frame


def user_taste_segments(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 8,
    min_movies: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Cluster users with at least `min_movies` movies into `n_segments` segments by genre profile.

    A user's profile holds the fraction of their movies in each genre.
    `distance` is the Euclidean distance from the profile to the centroid of its segment.
    """
    data = Dataset(spark, data_dir)
    genres = explode_movie_genres(data.movies)
    genre_index = F.row_number().over(Window.orderBy("genre")) - 1
    genre_lookup, n_genres = materialize_with_count(
        genres.select("genre").distinct().withColumn("at", genre_index)
    )
    user_movies = filter_to_catalogue(
        data.ratings.filter(has_ids()).select(*PAIR_KEYS), data.movies
    ).distinct()
    profiles = _build_genre_profiles(
        materialize(user_movies), genres.join(genre_lookup, "genre"), min_movies
    )
    profiles, n_users = materialize_with_count(profiles)
    if not n_users:
        return empty_frame(
            spark, "user_id bigint, n_movies bigint, segment int, distance double"
        )
    user_features = profiles.withColumn(
        "features", _to_sparse_vector("profile", max(1, n_genres))
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=30, tol=3e-3, predictionCol="segment"
    )
    return _with_centroid_distance(
        materialize(kmeans.fit(user_features).transform(user_features).drop("features"))
    )


def _build_genre_profiles(
    user_movies: DataFrame, genres: DataFrame, min_movies: int
) -> DataFrame:
    """Return `(user_id, n_movies, profile)` for users with at least `min_movies` movies.

    `profile` has one `(at, share)` entry per genre the user rated, where `at` is the genre index.
    """
    movie_counts = user_movies.groupBy("user_id").agg(F.count("*").alias("n_movies"))
    user_genres = skew_join(user_movies, genres.select("movie_id", "at"), "movie_id")
    counts = F.sort_array(F.collect_list(F.struct("at", "count"))).alias("counts")
    genre_counts = (
        user_genres.groupBy("user_id", "at").count().groupBy("user_id").agg(counts)
    )

    def to_genre_share(genre: Column) -> Column:
        return F.struct(
            genre.at.alias("at"), (genre["count"] / F.col("n_movies")).alias("share")
        )

    profile = F.coalesce(F.transform("counts", to_genre_share), F.array()).alias(
        "profile"
    )
    active_users = movie_counts.filter(F.col("n_movies") >= min_movies)
    return active_users.join(genre_counts, "user_id", "left").select(
        "user_id", "n_movies", profile
    )


def _to_sparse_vector(profile_col: str, size: int) -> Column:
    """Convert a profile to a sparse ML vector via JSON, as Spark has no function to build one."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col(profile_col)["at"].alias("indices"),
        F.col(profile_col)["share"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.create_map(F.lit("vector"), vector)), schema)[
        "vector"
    ]


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Compute each user's Euclidean distance to their segment's centroid.

    The squared distance is the centroid's squared norm plus a correction for the user's genres.
    """
    shares = assignments.select(
        "user_id", "n_movies", "segment", F.inline_outer("profile")
    )
    totals = shares.groupBy("segment", "at").agg(F.sum("share").alias("total"))
    mean_share = F.col("total") / F.col("count")
    centroids = totals.join(assignments.groupBy("segment").count(), "segment")
    centroids = materialize(
        centroids.select("segment", "at", mean_share.alias("usual"))
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.col("usual") ** 2).alias("squared")
    )

    correction = F.sum(F.col("share") * (F.col("share") - 2 * F.col("usual"))).alias(
        "correction"
    )
    shares_with_centroids = skew_join(shares, centroids, ["segment", "at"], "left")
    user_corrections = shares_with_centroids.groupBy(
        "user_id", "n_movies", "segment"
    ).agg(correction)
    squared_distance = F.greatest(
        F.col("squared") + F.zeroifnull("correction"), F.lit(0.0)
    )
    # Safe to broadcast: there is one row per segment, regardless of the number of users.
    return user_corrections.join(F.broadcast(squared_norms), "segment").select(
        "user_id",
        "n_movies",
        "segment",
        F.sqrt(F.round(squared_distance, 14)).alias("distance"),
    )
