"""Item-item similarity from co-occurring likes or tags. No trained model is required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import (
    DEFAULT_TOP_K,
    normalize_tags,
    filter_to_catalogue,
)
from matinee.analysis.requests import get_requesting_users
from matinee.analysis.users import get_liked_pairs, filter_by_users
from matinee.functions.stars import PAIR_KEYS, has_rating
from matinee.operators.joins import skew_join
from matinee.operators.overlap import COSINE, JACCARD, SHARED_COUNT, top_overlaps
from matinee.operators.partitioning import partition_count_for_rows
from matinee.operators.ranking import top_k
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize_with_count

MAX_BROADCAST_NEIGHBOURS = 500_000


def also_liked_movies(
    spark: SparkSession, data_dir: str, k: int = 10, min_common: int = 2
) -> DataFrame:
    """Return each movie's top `k` neighbours by cosine similarity of user likes."""
    overlaps = top_overlaps(
        _get_like_pairs(Dataset(spark, data_dir)), k, COSINE, min_common
    )
    return _format_overlaps(overlaps, "n_common")


def similar_movies_by_tags(
    spark: SparkSession, data_dir: str, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each movie's top `k` neighbours by Jaccard similarity of their tag sets."""
    data = Dataset(spark, data_dir)
    tags = filter_to_catalogue(
        normalize_tags(data.tags.select("tag", "movie_id")), data.movies
    )
    overlaps = top_overlaps(
        tags.distinct().toDF("owner", "item"), k, JACCARD, min_shared
    )
    return _format_overlaps(overlaps, "n_shared")


def neighbour_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, n_neighbours: int = 20
) -> DataFrame:
    """Recommend `k` unseen movies per requesting user with item-based collaborative filtering.

    Each movie keeps its top `n_neighbours` by co-occurrence count, the number of users who like
    both. A candidate's score sums these counts over the user's liked movies that have it as a
    neighbour, and `because_movie_id` is the liked movie that contributes most.

    The neighbour table scales with the catalogue, not with users or ratings. It is broadcast if it
    has at most `MAX_BROADCAST_NEIGHBOURS` rows, which avoids shuffling the candidates.
    """
    data = Dataset(spark, data_dir)
    neighbours, n_neighbour_rows = materialize_with_count(
        top_overlaps(_get_like_pairs(data), n_neighbours, SHARED_COUNT).select(
            "item", "partner", "n_shared"
        )
    )
    history = filter_by_users(
        data.ratings.select(*PAIR_KEYS, "rating"), get_requesting_users(data.requests)
    )
    max_rating = F.max(F.when(has_rating(), F.col("rating"))).alias("rating")
    seen, n_seen = materialize_with_count(history.groupBy(*PAIR_KEYS).agg(max_rating))
    seen = filter_to_catalogue(seen, data.movies)
    # Likes are unique per user and movie, so `n_seen` bounds their count. Repartitioning before
    # the join fans out shuffles about 1 / n_neighbours as many rows.
    n_partitions = partition_count_for_rows(spark, n_seen * n_neighbours)
    liked = (
        get_liked_pairs(seen)
        .repartition(n_partitions, "user_id")
        .toDF("user_id", "item")
    )
    if n_neighbour_rows <= MAX_BROADCAST_NEIGHBOURS:
        candidates = liked.join(F.broadcast(neighbours), "item")
        seen = seen.repartition(n_partitions, "user_id")
    else:
        candidates = skew_join(liked, neighbours, "item")
    ranked = top_k(
        _score_unseen_movies(candidates, seen),
        ["user_id"],
        [F.desc("score"), "movie_id"],
        k,
    )
    return ranked.select("user_id", "rank", "movie_id", "score", "because_movie_id")


def _score_unseen_movies(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Sum candidate scores per user and movie, excluding movies the user has seen.

    Seen movies are unioned in as marker rows with a null `item`. Unlike an anti join on user and
    movie, this needs no shuffle when both inputs are co-partitioned by user.
    """
    contributions = candidates.select(
        "user_id", F.col("partner").alias("movie_id"), "item", "n_shared"
    )
    top_contributor = F.min(F.struct(-F.col("n_shared"), "item"))["item"]
    return (
        contributions.unionByName(seen.select(*PAIR_KEYS), allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("n_shared").alias("score"),
            top_contributor.alias("because_movie_id"),
            F.every(F.isnotnull("item")).alias("is_unseen"),
        )
        .filter("is_unseen")
    )


def _get_like_pairs(data: Dataset) -> DataFrame:
    ratings = filter_to_catalogue(
        data.ratings.select(*PAIR_KEYS, "rating"), data.movies
    )
    return get_liked_pairs(ratings).toDF("owner", "item")


def _format_overlaps(overlaps: DataFrame, shared: str) -> DataFrame:
    selected = overlaps.select("item", "rank", "partner", "n_shared", "score")
    return selected.toDF("movie_id", "rank", "similar_movie_id", shared, "similarity")
