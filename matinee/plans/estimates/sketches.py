"""Approximate audience sizes, quantiles and frequent tags, shuffling sketches instead of rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee.analysis.catalogue import normalize_tags, explode_movie_genres
from matinee.functions.dates import utc_month
from matinee.functions.stars import (
    PAIR_KEYS,
    is_positive,
    is_valid_rating,
    is_valid_dated_rating,
)
from matinee.operators.joins import skew_join
from matinee.operators.partitioning import explode_block_ids
from matinee.session import session_defaults
from matinee.sources.dataset import Dataset
from matinee.storage.scratch import materialize

AUDIENCE_SKETCH_BITS = 13
FAN_SKETCH_BITS = 14
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000
MIN_TRACKED_TAGS = 20_000
MAX_TRACKED_TAGS = 1_000_000
TRACKED_PER_FREQUENT_TAG = 30

# By default, a task with over 128 sketches falls back to sort-based aggregation.
# At this higher threshold, the sketches use at most 64 MB.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"
}


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users rating each genre, per UTC month and all-time (null month).

    The all-time figure merges the monthly HyperLogLog sketches. The standard error is about 1%.
    """
    data = Dataset(spark, data_dir)
    ratings = data.ratings.filter(is_valid_dated_rating())
    ratings = ratings.select(*PAIR_KEYS, utc_month("rated_at").alias("month"))
    monthly_sketches = (
        skew_join(ratings, explode_movie_genres(data.movies), "movie_id")
        .groupBy("genre", "month")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("users"),
        )
    )
    audiences = monthly_sketches.groupingSets(
        [["genre", "month"], ["genre"]], "genre", "month"
    ).agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )
    with session_defaults(spark, SKETCH_AGGREGATION_CONF):
        return materialize(audiences)


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity between the positive raters of each pair of genres.

    Users are aggregated into one theta sketch per genre, and only those sketches are paired, so the
    work after the scan is proportional to the output size. The standard error is below 1%.
    """
    data = Dataset(spark, data_dir)
    liked_pairs = data.ratings.filter(is_valid_rating() & is_positive()).select(
        *PAIR_KEYS
    )
    genre_sketches = materialize(
        skew_join(liked_pairs, explode_movie_genres(data.movies), "movie_id")
        .groupBy("genre")
        .agg(F.theta_sketch_agg("user_id", FAN_SKETCH_BITS).alias("fans"))
    )
    genre_index = F.row_number().over(Window.orderBy("genre")) - 1
    genre_lookup = genre_sketches.select("genre", genre_index.alias("place"))
    indexed = genre_sketches.join(genre_lookup, "genre")
    replicated = indexed.filter(F.col("place") > 0).withColumn(
        "place", explode_block_ids(F.col("place"))
    )
    pairs = indexed.toDF("genre_a", "a", "place").join(
        replicated.toDF("genre_b", "b", "place"), "place"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", FAN_SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "genre_a",
        "genre_b",
        union_size.alias("approx_union"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("approx_overlap"),
    )


def approx_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-user rating count and mean rating, within 0.01% rank error."""
    measures = {
        "n_ratings": F.count("*").cast("double"),
        "mean_rating": F.avg("rating"),
    }
    user_stats = (
        Dataset(spark, data_dir)
        .ratings.filter(is_valid_rating())
        .groupBy("user_id")
        .agg(*(value.alias(name) for name, value in measures.items()))
    )
    fractions = [percentile / 100 for percentile in PERCENTILES]
    summary = user_stats.agg(
        F.count("*").alias("n_users"),
        *(
            F.percentile_approx(name, fractions, QUANTILE_ACCURACY).alias(name)
            for name in measures
        ),
    )
    unpivoted = summary.unpivot("n_users", list(measures), "measure", "values").select(
        "*", F.posexplode(F.lit(list(PERCENTILES))).alias("index", "percentile")
    )
    value = F.col("values")[F.col("index")]
    return unpivoted.select("measure", "percentile", "n_users", value.alias("value"))


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find tags whose estimated frequency is at least `min_share` of all tag rows.

    A frequent-items sketch is sized so that the count error is below `min_share / 8` of all rows.
    Falls back to exact counts if `min_share` is too small for Spark's largest sketch. Case and
    leading or trailing spaces are ignored.
    """
    tags = normalize_tags(Dataset(spark, data_dir).tags)
    n_tracked = max(MIN_TRACKED_TAGS, int(TRACKED_PER_FREQUENT_TAG / min_share))
    if n_tracked > MAX_TRACKED_TAGS:
        tag_counts = tags.groupBy("tag").agg(F.count("*").alias("approx_count"))
        tag_counts = tag_counts.withColumn(
            "n_total", F.lit(tags.count()).cast("bigint")
        )
    else:
        sketch_args = F.lit(int(2 / min_share)), F.lit(n_tracked)
        top_tags = F.call_function("approx_top_k", F.col("tag"), *sketch_args)
        summary = tags.agg(top_tags.alias("frequent"), F.count("*").alias("n_total"))
        tag_counts = summary.select(
            F.inline("frequent").alias("tag", "approx_count"), "n_total"
        )
    return tag_counts.filter(F.col("approx_count") >= min_share * F.col("n_total"))
