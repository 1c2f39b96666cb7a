"""Review counts by genre and decade, and their sensitivity to the review definition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.reviews import (
    REVIEW_COUNT_COLUMNS,
    union_activity,
    pair_activity,
    aggregate_pair_activity,
    positive_percentage,
    review_counts,
)
from matinee.functions.stars import (
    LENIENT_THRESHOLD,
    PAIR_KEYS,
    is_positive,
    percentage,
    sum_if,
)
from matinee.functions.text import split_genres, release_decade
from matinee.operators.joins import skew_join
from matinee.operators.ranking import rank_distinct_counts
from matinee.operators.totals import totals_by
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize


def genre_decade_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by genre and release decade; a null in either column marks a rollup.

    A movie is counted under each of its genres but only once in the all-genre rollups. A cube over
    the exploded genre rows would double-count it.
    """
    data = Dataset(spark, data_dir)
    reviewed = data.movies.join(review_counts(data.ratings, data.tags), "movie_id")
    exploded = (
        reviewed.withColumn("genre", F.explode(F.array_append(split_genres(), None)))
        .withColumn("decade", F.explode(F.array(release_decade(), F.lit(None))))
        .select("genre", "decade", F.lit(1).alias("n_movies"), *REVIEW_COUNT_COLUMNS)
    )
    return totals_by(exploded, "genre", "decade").select("*", positive_percentage())


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's rank and majority sentiment at the 3.5-star and 4-star thresholds.

    `verdict_flips` is true when most reviews are positive at 3.5 stars but not at 4.
    """
    data = Dataset(spark, data_dir)
    conditions = {
        "n_reviews": F.lit(True),
        "positive_lenient": is_positive(LENIENT_THRESHOLD),
        "positive_strict": is_positive(),
    }
    pairs = aggregate_pair_activity(union_activity(data.ratings, data.tags, conditions))
    counts = materialize(
        pairs.filter("n_tags > 0 AND n_reviews > 0")
        .groupBy("movie_id")
        .agg(*(F.sum(F.col(name) * F.col("n_tags")).alias(name) for name in conditions))
        .join(data.movies, "movie_id", "left_semi")
    )
    ranked = counts
    for count_col, rank_col in (
        ("positive_lenient", "rank_lenient"),
        ("positive_strict", "rank_strict"),
    ):
        ranked = skew_join(
            ranked, rank_distinct_counts(counts, count_col, rank_col), count_col
        )
    verdict_flips = F.expr(
        "2 * positive_lenient > n_reviews AND 2 * positive_strict <= n_reviews"
    )
    return ranked.select(
        "movie_id",
        *conditions,
        "rank_lenient",
        "rank_strict",
        verdict_flips.alias("verdict_flips")
    )


def tagging_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's positive percentage for all, tagged and tag-count-weighted ratings."""
    data = Dataset(spark, data_dir)
    pairs = pair_activity(data.ratings, data.tags).withColumn(
        "n_rated", F.col("n_positive") + F.col("n_negative")
    )
    is_tagged = F.col("n_tags") > 0
    n_ratings = F.sum("n_rated")
    n_tagged = sum_if(is_tagged, "n_rated")
    n_reviews = F.sum(F.col("n_rated") * F.col("n_tags"))
    n_positive_reviews = F.sum(F.col("n_positive") * F.col("n_tags"))
    percentages = (
        pairs.filter(F.col("n_rated") > 0)
        .groupBy("movie_id")
        .agg(
            n_ratings.alias("n_ratings"),
            n_tagged.alias("n_tagged"),
            n_reviews.alias("n_reviews"),
            percentage(F.sum("n_positive"), n_ratings).alias("all_percentage"),
            percentage(sum_if(is_tagged, "n_positive"), n_tagged).alias(
                "tagged_percentage"
            ),
            percentage(n_positive_reviews, n_reviews).alias("review_percentage"),
        )
    )
    return percentages.join(data.movies, "movie_id", "left_semi")
