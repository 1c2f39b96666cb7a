"""Frequent itemsets and association rules over liked movies."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import filter_to_catalogue
from matinee.analysis.users import get_liked_pairs
from matinee.functions.stars import PAIR_KEYS
from matinee.operators.frequent_sets import find_frequent_itemsets
from matinee.operators.joins import skew_join
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize

MIN_USERS = 8
INVERSE_MIN_SUPPORT = 500


def frequent_liked_sets(
    spark: SparkSession,
    data_dir: str,
    min_users: int = MIN_USERS,
    inverse_min_support: int = INVERSE_MIN_SUPPORT,
) -> DataFrame:
    """Find all frequent itemsets of two or more liked movies.

    An itemset is frequent if at least `min_users` users like all its movies and its `support` is
    at least `1 / inverse_min_support`. Support is relative to the users who like any catalogue movie.
    """
    itemsets, n_users = _mine_frequent_itemsets(
        Dataset(spark, data_dir), min_users, inverse_min_support
    )
    return itemsets.filter(F.size("movie_ids") > 1).select(
        "movie_ids",
        F.size("movie_ids").alias("n_movies"),
        "n_users",
        (F.col("n_users") / n_users).alias("support"),
    )


def watch_next_rules(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.3
) -> DataFrame:
    """Derive association rules `liked_ids` -> `movie_id` from the frequent itemsets.

    `confidence` is the fraction of users liking all of `liked_ids` who also like `movie_id`.
    `lift` is the confidence divided by the support of `movie_id`.
    """
    itemsets, n_users = _mine_frequent_itemsets(
        Dataset(spark, data_dir), MIN_USERS, INVERSE_MIN_SUPPORT
    )
    itemsets = materialize(itemsets)
    rules = itemsets.filter(F.size("movie_ids") > 1).withColumn(
        "movie_id", F.explode("movie_ids")
    )
    rules = rules.withColumn(
        "liked_ids", F.array_except("movie_ids", F.array("movie_id"))
    )
    rules = skew_join(rules, itemsets.toDF("liked_ids", "n_reached"), "liked_ids")
    item_counts = itemsets.filter(F.size("movie_ids") == 1).select(
        F.col("movie_ids")[0], "n_users"
    )
    rules = skew_join(rules, item_counts.toDF("movie_id", "n_fans"), "movie_id")
    confidence = F.col("n_users") / F.col("n_reached")
    return rules.filter(confidence >= min_confidence).select(
        "liked_ids",
        "movie_id",
        "n_users",
        confidence.alias("confidence"),
        (confidence * n_users / F.col("n_fans")).alias("lift"),
    )


def _mine_frequent_itemsets(
    data: Dataset, min_users: int, inverse_min_support: int
) -> tuple[DataFrame, int]:
    liked = get_liked_pairs(
        filter_to_catalogue(data.ratings.select(*PAIR_KEYS, "rating"), data.movies)
    )
    liked = materialize(liked.toDF("owner", "item"))
    n_users = liked.select("owner").distinct().count()
    itemsets = find_frequent_itemsets(
        liked, n_users, max(min_users, math.ceil(n_users / inverse_min_support))
    )
    return itemsets.toDF("movie_ids", "n_users"), n_users
