"""Review count aggregations.

A review is a rating paired with one tag from the same user on the same movie. A rating with three
tags counts as three reviews, and an untagged rating as none. Counting never materializes those
rows: a user-movie pair with r ratings and t tags has r * t reviews, so both sides are pre-aggregated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.stars import (
    PAIR_KEYS,
    POSITIVE_THRESHOLD,
    has_ids,
    is_positive,
    is_valid_rating,
    percentage,
    polarity,
    sum_if,
)
from matinee.operators.joins import Spread, skew_join
from matinee.operators.partitioning import repeat_rows
from matinee.storage.scratch import materialize

ACTIVITY_COLUMNS = ["n_positive", "n_negative", "n_tags"]
REVIEW_COUNT_COLUMNS = ["positive_count", "negative_count"]


def union_activity(
    ratings: DataFrame, tags: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Union valid ratings and tags, with 0/1 indicators for each rating condition and `n_tags`."""
    rating_flags = ratings.filter(is_valid_rating()).select(
        *PAIR_KEYS,
        *(
            condition.cast("bigint").alias(name)
            for name, condition in conditions.items()
        ),
        F.lit(0).cast("bigint").alias("n_tags"),
    )
    return rating_flags.union(
        tags.filter(has_ids()).select(
            *PAIR_KEYS, *(F.lit(0) for _ in conditions), F.lit(1)
        )
    )


def aggregate_pair_activity(
    activity: DataFrame, spread: Spread | None = None
) -> DataFrame:
    """Sum the output of `union_activity` per user-movie pair.

    Most pairs occur once, so map-side aggregation would use memory without reducing the shuffle.
    Pass a precomputed `spread` on the pair keys to skip the scan needed to build one.
    """
    spread = spread or Spread(activity, *PAIR_KEYS)
    aggregations = {
        name: F.sum(name) for name in activity.columns if name not in PAIR_KEYS
    }
    return spread.totals(spread.deal(activity), **aggregations)


def polarity_conditions(threshold: float = POSITIVE_THRESHOLD) -> dict[str, Column]:
    """Return the positive and negative rating conditions, keyed by output column."""
    return {"n_positive": is_positive(threshold), "n_negative": ~is_positive(threshold)}


def pair_activity(
    ratings: DataFrame,
    tags: DataFrame,
    threshold: float = POSITIVE_THRESHOLD,
    spread: Spread | None = None,
) -> DataFrame:
    """Compute `(user_id, movie_id, n_positive, n_negative, n_tags)` with one aggregation and no join."""
    return aggregate_pair_activity(
        union_activity(ratings, tags, polarity_conditions(threshold)), spread
    )


def is_reviewed() -> Column:
    """Check whether a pair's totals include at least one rating and one tag."""
    return F.expr("n_tags > 0 AND n_positive + n_negative > 0")


def count_reviews(activity: DataFrame) -> DataFrame:
    """Return `(movie_id, positive_count, negative_count)` for each reviewed movie."""
    reviewed = activity.filter(is_reviewed())
    return reviewed.groupBy("movie_id").agg(
        F.sum(F.col("n_positive") * F.col("n_tags")).alias("positive_count"),
        F.sum(F.col("n_negative") * F.col("n_tags")).alias("negative_count"),
    )


def review_counts(
    ratings: DataFrame,
    tags: DataFrame,
    threshold: float = POSITIVE_THRESHOLD,
    spread: Spread | None = None,
) -> DataFrame:
    """Count positive and negative reviews per reviewed movie, including those not in the catalogue."""
    return count_reviews(pair_activity(ratings, tags, threshold, spread))


def combine_with_totals(incoming: DataFrame, totals: DataFrame) -> DataFrame:
    """Union incoming activity with the same pairs' running totals, which already include it."""
    return totals.withColumn("is_total", F.lit(True)).union(
        incoming.select("*", F.lit(False))
    )


def compute_review_deltas(activity: DataFrame, all_new: bool = False) -> DataFrame:
    """Compute per-movie review count deltas from the output of `combine_with_totals`.

    The delta is each pair's current count minus its previous count, so a new tag on an existing
    rating counts once, as does a new rating with an existing tag. Set `all_new` if there is no prior
    activity; the deltas then come directly from the totals, avoiding a shuffle on the pair keys.
    """
    is_total = F.col("is_total")
    if all_new:
        return count_reviews(activity.filter(is_total))
    # A pair with no ratings or no tags has no new ones either, so its delta is 0 without its totals row.
    relevant_activity = activity.filter(~is_total | is_reviewed())
    pair_counts = relevant_activity.groupBy(*PAIR_KEYS).agg(
        *(sum_if(is_total, name).alias(name) for name in ACTIVITY_COLUMNS),
        *(sum_if(~is_total, name).alias(f"new_{name}") for name in ACTIVITY_COLUMNS),
    )

    def sum_deltas(count_col: str) -> Column:
        previous = (F.col(count_col) - F.col(f"new_{count_col}")) * (
            F.col("n_tags") - F.col("new_n_tags")
        )
        return F.sum(F.col(count_col) * F.col("n_tags") - previous)

    deltas = pair_counts.groupBy("movie_id").agg(
        sum_deltas("n_positive").alias("positive_count"),
        sum_deltas("n_negative").alias("negative_count"),
    )
    return deltas.filter(total_reviews() > 0)


def total_reviews() -> Column:
    """Return the sum of the positive and negative review counts."""
    return F.col("positive_count") + F.col("negative_count")


def positive_percentage() -> Column:
    """Return the percentage of reviews that are positive."""
    return percentage(F.col("positive_count"), total_reviews()).alias(
        "positive_percentage"
    )


def negative_percentage() -> Column:
    """Return the percentage of reviews that are negative."""
    return percentage(F.col("negative_count"), total_reviews()).alias(
        "negative_percentage"
    )


def compute_catalogue_sentiment(
    movies: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Add review counts and percentages to every catalogue movie, all null if it has no reviews."""
    with_counts = movies.join(
        review_counts(ratings, tags, threshold), "movie_id", "left"
    )
    return with_counts.select(
        *movies.columns,
        *REVIEW_COUNT_COLUMNS,
        positive_percentage(),
        negative_percentage(),
    )


def build_review_rows(
    movies: DataFrame,
    ratings: DataFrame,
    tags: DataFrame,
    threshold: float = POSITIVE_THRESHOLD,
) -> DataFrame:
    """Return one row per review of a catalogue movie, with null polarity for invalid ratings.

    A pair has few distinct rating values however often it was rated, so duplicates are aggregated
    before the join. The counts are then expanded across many tasks, as a hot key yields millions of rows.
    """
    rating_counts = (
        ratings.filter(has_ids())
        .groupBy(*PAIR_KEYS, "rating")
        .agg(F.count("*").alias("n_ratings"))
    )
    tag_counts = materialize(tags.filter(has_ids()).groupBy(*PAIR_KEYS, "tag").count())
    joined = skew_join(
        skew_join(tag_counts, movies, "movie_id"),
        rating_counts,
        PAIR_KEYS,
        keys_from=tag_counts,
    )
    joined = joined.withColumn("count", F.col("count") * F.col("n_ratings")).drop(
        "n_ratings"
    )
    reviews = repeat_rows(joined, "count")
    return reviews.select(
        *PAIR_KEYS,
        "title",
        "genres",
        "rating",
        "tag",
        polarity(threshold).alias("polarity"),
    )
