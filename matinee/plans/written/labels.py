"""Count and look up labelled reviews, and join them to movies."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.reviews import REVIEW_COUNT_COLUMNS, positive_percentage
from matinee.functions.stars import has_rating
from matinee.operators.joins import skew_join
from matinee.sources.dataset import Dataset
from matinee.sources.review_pages import extract_page_entries
from matinee.storage.tables import Output

NEGATIVE, POSITIVE = 0, 1

# Default (review id, expected label) pairs to spot-check.
SPOT_CHECKS = ((10272934, NEGATIVE), (8112052, POSITIVE))


def has_label(*labels: int) -> Column:
    """Return a predicate matching reviews with any of the given labels."""
    return F.col("label").isin(*labels)


def labelled_review_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split reviews into negative and positive tables, and return the count per label.

    Writes `negative_reviews` and `positive_reviews` to the output folder. Null and unexpected
    labels are also counted, with a null sentiment.
    """
    reviews = Dataset(spark, data_dir).reviews
    Output(spark, output_dir).replace_tables(
        negative_reviews=reviews.filter(has_label(NEGATIVE)),
        positive_reviews=reviews.filter(has_label(POSITIVE)),
    )
    sentiment = F.when(has_label(NEGATIVE), "negative").when(
        has_label(POSITIVE), "positive"
    )
    return reviews.groupBy("label").agg(
        sentiment.alias("sentiment"), F.count("*").alias("n")
    )


def review_spot_check(
    spark: SparkSession, data_dir: str, checks: Sequence[tuple[int, int]] = SPOT_CHECKS
) -> DataFrame:
    """Return the reviews matching the (id, expected label) pairs, omitting label mismatches."""
    conditions = (
        (F.col("id") == review_id) & has_label(label) for review_id, label in checks
    )
    return Dataset(spark, data_dir).reviews.filter(
        reduce(or_, conditions, F.lit(False))
    )


def reviews_in_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled reviews whose id appears in a parseable JSON review page."""
    data = Dataset(spark, data_dir)
    fetched_ids = (
        extract_page_entries(data.table("review_dumps")).select("id").distinct()
    )
    return skew_join(data.reviews, fetched_ids, "id", "left_semi")


def movie_label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's review sentiment with its mean star rating.

    The review-to-movie mapping is only available in the JSON pages. A review counts once for each
    movie it is listed under.
    """
    data = Dataset(spark, data_dir)
    review_movies = (
        extract_page_entries(data.table("review_dumps"))
        .select("id", "movie_id")
        .distinct()
    )
    labels = (
        data.reviews.filter(has_label(NEGATIVE, POSITIVE))
        .select("id", "label")
        .distinct()
    )
    sentiment_counts = (
        review_movies.join(labels, "id")
        .groupBy("movie_id")
        .agg(
            F.count_if(has_label(POSITIVE)).alias("positive_count"),
            F.count_if(has_label(NEGATIVE)).alias("negative_count"),
        )
    )
    ratings = data.ratings.filter(has_rating())
    mean_ratings = ratings.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"))
    joined = data.movies.join(sentiment_counts, "movie_id").join(
        mean_ratings, "movie_id", "left"
    )
    return joined.select(
        "movie_id", "title", *REVIEW_COUNT_COLUMNS, positive_percentage(), "mean_rating"
    )
