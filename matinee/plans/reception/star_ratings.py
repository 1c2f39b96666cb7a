"""Statistics for all star ratings, tagged or not: overall, by genre and over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.functions.dates import utc_day, utc_month
from matinee.functions.stars import (
    PAIR_KEYS,
    STAR_SCALE,
    is_positive,
    is_valid_rating,
    is_valid_dated_rating,
    percentage,
    sum_if,
)
from matinee.functions.text import split_genres
from matinee.operators.joins import skew_join
from matinee.operators.ranking import top_k
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize

BASELINE_DAYS = 28


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalogue movie's distinct users and rating mean, stddev, median and histogram.

    Everything except the user count is derived from per-movie rating frequencies, so the exact
    median sorts only about a dozen rows even for a heavily rated movie.
    """
    data = Dataset(spark, data_dir)
    ratings = data.ratings.filter(is_valid_rating())
    rating = F.col("rating")
    n = F.col("n")
    total = F.col("total")
    movie_window = Window.partitionBy("movie_id")
    frequencies = (
        ratings.groupBy("movie_id", "rating")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "reached": F.sum(n).over(movie_window.orderBy("rating")),
                "total": F.sum(n).over(movie_window),
                "mean": F.sum(n * rating).over(movie_window)
                / F.sum(n).over(movie_window),
            }
        )
    )
    lower_median = F.min(F.when(2 * F.col("reached") >= total, rating))
    upper_median = F.min(F.when(2 * F.col("reached") > total, rating))
    stats = frequencies.groupBy("movie_id").agg(
        F.sum(n).alias("n_ratings"),
        F.first("mean").alias("mean_rating"),
        F.sqrt(F.sum(n * (rating - F.col("mean")) ** 2) / F.sum(n)).alias(
            "stddev_rating"
        ),
        ((lower_median + upper_median) / 2).alias("median_rating"),
        F.array(*(sum_if(rating == stars, "n") for stars in STAR_SCALE)).alias(
            "histogram"
        ),
    )
    user_counts = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    empty_histogram = F.array_repeat(F.lit(0).cast("bigint"), len(STAR_SCALE))
    return data.movies.join(
        stats.join(user_counts, "movie_id"), "movie_id", "left"
    ).select(
        "movie_id",
        F.zeroifnull("n_ratings").alias("n_ratings"),
        F.zeroifnull("n_users").alias("n_users"),
        "mean_rating",
        "stddev_rating",
        "median_rating",
        F.coalesce("histogram", empty_histogram).alias("histogram"),
    )


def genre_top_weighted(
    spark: SparkSession, data_dir: str, k: int = 5, prior_votes: int = 25
) -> DataFrame:
    """Return the top `k` movies per genre by Bayesian average rating.

    Each movie gets `prior_votes` pseudo-ratings at the global mean, so neither rating volume nor a
    small sample dominates the ranking.
    """
    data = Dataset(spark, data_dir)
    totals = materialize(
        data.ratings.filter(is_valid_rating())
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
    )
    (global_mean,) = totals.agg(F.sum("stars") / F.sum("n_ratings")).first()
    score = (F.col("stars") + prior_votes * F.lit(global_mean)) / (
        F.col("n_ratings") + prior_votes
    )
    scored = data.movies.join(totals, "movie_id").select(
        "*", F.explode(split_genres()).alias("genre"), score.alias("score")
    )
    top_movies = top_k(scored, ["genre"], [F.round("score", 9).desc(), "movie_id"], k)
    return top_movies.select("genre", "rank", "movie_id", "title", "n_ratings", "score")


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by movie and UTC month.

    Includes the running mean and the rolling three-month positive percentage.
    """
    monthly_totals = (
        Dataset(spark, data_dir)
        .ratings.filter(is_valid_dated_rating())
        .groupBy("movie_id", utc_month("rated_at").alias("month"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("stars"),
            F.count_if(is_positive()).alias("n_positive"),
        )
    )
    cumulative_window = Window.partitionBy("movie_id").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    rolling_window = cumulative_window.rangeBetween(-2, 0)
    rolling_percentage = percentage(
        F.sum("n_positive").over(rolling_window),
        F.sum("n_ratings").over(rolling_window),
    )
    return monthly_totals.select(
        "movie_id",
        "month",
        "n_ratings",
        (F.col("stars") / F.col("n_ratings")).alias("mean_rating"),
        (
            F.sum("stars").over(cumulative_window)
            / F.sum("n_ratings").over(cumulative_window)
        ).alias("running_mean"),
        rolling_percentage.alias("recent_positive_percentage"),
    )


def rating_bursts(
    spark: SparkSession, data_dir: str, min_ratings: int = 10, spike_factor: int = 5
) -> DataFrame:
    """Detect spikes in rating volume per movie and UTC day.

    A spike has at least `min_ratings` ratings and exceeds `spike_factor` times the daily mean of
    the previous 28 days. `n_one_movie_users` counts that day's raters who rated no other movie.
    """
    dated_ratings = Dataset(spark, data_dir).ratings.filter(is_valid_dated_rating())
    ratings = dated_ratings.select(
        *PAIR_KEYS, "rating", utc_day("rated_at").alias("day")
    )
    daily_totals = ratings.groupBy("movie_id", "day").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("stars")
    )
    baseline_window = Window.partitionBy("movie_id").orderBy(F.unix_date("day"))
    baseline_window = baseline_window.rangeBetween(-BASELINE_DAYS, -1)
    with_baseline = daily_totals.select(
        "movie_id",
        "day",
        "n_ratings",
        F.zeroifnull(F.sum("n_ratings").over(baseline_window)).alias("n_before"),
        (F.col("stars") / F.col("n_ratings")).alias("mean_rating"),
        (
            F.sum("stars").over(baseline_window)
            / F.sum("n_ratings").over(baseline_window)
        ).alias("mean_before"),
    )
    bursts = materialize(
        with_baseline.filter(F.col("n_ratings") >= min_ratings).filter(
            BASELINE_DAYS * F.col("n_ratings") > spike_factor * F.col("n_before")
        )
    )

    one_movie_users = (
        ratings.groupBy("user_id")
        .agg((F.min("movie_id") == F.max("movie_id")).alias("has_one_movie"))
        .filter("has_one_movie")
    )
    join_keys = ["movie_id", "day"]
    raters = skew_join(
        ratings.drop("rating"), bursts.select(join_keys), join_keys, "left_semi"
    )
    one_movie_user_counts = (
        raters.distinct()
        .join(one_movie_users, "user_id", "left_semi")
        .groupBy(join_keys)
        .agg(F.count("*").alias("n_one_movie_users"))
    )
    return bursts.join(one_movie_user_counts, join_keys, "left").fillna(
        0, "n_one_movie_users"
    )
