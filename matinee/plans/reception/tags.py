"""Analysis of users' free-text movie tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import (
    MAX_SAMPLE_TAGS,
    normalize_tags,
    filter_to_catalogue,
    with_sample_tags,
)
from matinee.functions.stars import PAIR_KEYS, has_ids, is_positive, is_valid_rating
from matinee.operators.joins import skew_join
from matinee.operators.ranking import top_k
from matinee.sources.dataset import Dataset


def movie_tag_samples(
    spark: SparkSession, data_dir: str, n: int = MAX_SAMPLE_TAGS
) -> DataFrame:
    """Return up to `n` sample tags and a `has_tags` flag for each catalogue movie."""
    data = Dataset(spark, data_dir)
    return with_sample_tags(data.movies.select("movie_id"), data.tags, n).select(
        "movie_id",
        F.size("tags").alias("n_sampled"),
        (F.size("tags") > 0).alias("has_tags"),
        "tags",
    )


def movie_top_tags(
    spark: SparkSession, data_dir: str, k: int = MAX_SAMPLE_TAGS
) -> DataFrame:
    """Return each movie's top `k` tags (trimmed, case-insensitive) by distinct user count."""
    data = Dataset(spark, data_dir)
    user_counts = (
        normalize_tags(data.tags.filter(has_ids()))
        .groupBy("movie_id", "tag")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    top_tags = top_k(user_counts, ["movie_id"], [F.desc("n_users"), "tag"], k)
    catalogue_tags = top_tags.join(data.movies, "movie_id", "left_semi")
    return catalogue_tags.select("movie_id", "rank", "tag", "n_users")


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating sentiment per tag, ignoring case and surrounding spaces."""
    data = Dataset(spark, data_dir)
    tags = filter_to_catalogue(
        normalize_tags(data.tags.filter(has_ids()).select(*PAIR_KEYS, "tag")),
        data.movies,
    )
    rating_totals = (
        data.ratings.filter(is_valid_rating())
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_if(is_positive()).alias("n_positive"),
            F.sum("rating").alias("stars"),
        )
    )
    return (
        skew_join(tags, rating_totals, PAIR_KEYS)
        .groupBy("tag")
        .agg(
            F.sum("n_positive").alias("positive_count"),
            F.sum(F.col("n_ratings") - F.col("n_positive")).alias("negative_count"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.count_distinct("user_id").alias("n_users"),
            (F.sum("stars") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )


def tagged_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-movie pairs with tags but no rating; these yield no review and count as unseen."""
    data = Dataset(spark, data_dir)
    tagged_pairs = (
        data.tags.filter(has_ids())
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("n_tags"), F.max("tagged_at").alias("last_tagged_at"))
    )
    return tagged_pairs.join(
        data.ratings.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_anti"
    )
