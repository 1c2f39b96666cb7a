"""Streaming per-movie metrics: review counts, current scores and weekly rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import DEFAULT_TOP_K
from matinee.analysis.current import current_ratings, get_rating_upserts
from matinee.analysis.reviews import (
    REVIEW_COUNT_COLUMNS,
    union_activity,
    compute_review_deltas,
    combine_with_totals,
    polarity_conditions,
    positive_percentage,
)
from matinee.functions.stars import (
    PAIR_KEYS,
    POSITIVE_THRESHOLD,
    is_positive,
    is_valid_dated_rating,
)
from matinee.operators.ranking import top_k
from matinee.operators.totals import totals_by
from matinee.sources.dataset import SCHEMAS
from matinee.storage.scratch import materialize
from matinee.streaming.runner import TriggerConfig, StreamJob


def stream_movie_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each movie's review counts from the rating and tag streams.

    A stream-stream join would buffer every row and emit every review. Instead, the state is three
    counts per user-movie pair. Each micro-batch contains its input rows and the updated counts of
    the affected pairs, which together give the review deltas. Writes to `live_movie_sentiment`.
    """
    job = StreamJob("movie_sentiment", spark, data_dir, output_dir, trigger)
    table = job.output.table(
        "live_movie_sentiment",
        "movie_id bigint, title string, positive_count bigint, negative_count bigint, "
        "positive_percentage double",
    )
    titles = job.data.movies.select("movie_id", "title")
    activity = union_activity(
        job.source("ratings"), job.source("movie_tags"), polarity_conditions()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = materialize(compute_review_deltas(batch_df, all_new=batch_id == 0))
        previous_counts = table.read(before=batch_id).select(
            "movie_id", *REVIEW_COUNT_COLUMNS
        )
        counts = totals_by(previous_counts.union(deltas), "movie_id")
        table.replace(
            titles.join(counts, "movie_id").select("*", positive_percentage()), batch_id
        )

    job.each_batch(
        combine_with_totals(activity, totals_by(activity, *PAIR_KEYS)),
        process_batch,
        "update",
    )
    return table.read()


def stream_current_movie_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each movie's score, counting only each user's latest rating.

    Each micro-batch is upserted into `live_ratings`. Only the upserted ratings update
    `live_movie_scores`, each by its delta from the rating it replaced.
    """
    job = StreamJob("current_movie_scores", spark, data_dir, output_dir, trigger)
    ratings_table = job.output.keyed_table(
        "live_ratings",
        SCHEMAS["ratings"] + ", replaced double",
        PAIR_KEYS,
        sorted_by="user_id",
    )
    scores_table = job.output.table(
        "live_movie_scores",
        "movie_id bigint, n_users bigint, n_positive bigint, stars double, mean_rating double",
    )
    previous_rating = F.col("replaced")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts = get_rating_upserts(
            current_ratings(batch_df), ratings_table.near(batch_df, before=batch_id)
        )
        upserts = ratings_table.upsert(upserts, batch_id)
        deltas = upserts.groupBy("movie_id").agg(
            F.count_if(previous_rating.isNull()),
            F.count_if(is_positive())
            - F.count_if(previous_rating >= POSITIVE_THRESHOLD),
            F.sum(F.col("rating") - F.zeroifnull(previous_rating)),
        )
        totals = totals_by(
            scores_table.read(before=batch_id).drop("mean_rating").union(deltas),
            "movie_id",
        )
        scores_table.replace(
            totals.withColumn("mean_rating", totals.stars / totals.n_users), batch_id
        )

    job.each_batch(job.source("ratings"), process_batch)
    return scores_table.read().drop("stars")


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank the top `k` movies by positive rating count in four-week sliding windows.

    A window starts every Thursday (UTC). Counts never decrease, so its new ranking is the top `k`
    of its previous ranking and the counts updated by the micro-batch. Writes to `trending_movies`.
    """
    job = StreamJob("trending_movies", spark, data_dir, output_dir, trigger)
    table = job.output.table(
        "trending_movies",
        "window_start timestamp, rank int, movie_id bigint, title string, n_positive bigint",
    )
    titles = job.data.movies.select("movie_id", "title")
    # Windows are aligned to the Unix epoch, which was a Thursday.
    counts = (
        job.source("ratings")
        .filter(is_valid_dated_rating() & is_positive())
        .groupBy(
            F.window("rated_at", "28 days", "7 days").start.alias("window_start"),
            "movie_id",
        )
        .agg(F.count("*").alias("n_positive"))
    )

    def get_top_movies(candidates: DataFrame) -> DataFrame:
        return top_k(
            candidates, ["window_start"], [F.desc("n_positive"), "movie_id"], k
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_top_k = materialize(get_top_movies(batch_df.join(titles, "movie_id")))
        previous_top_k = table.read(before=batch_id)
        candidates = previous_top_k.unionByName(batch_top_k).groupBy(
            "window_start", "movie_id", "title"
        )
        updated_top_k = get_top_movies(
            candidates.agg(F.max("n_positive").alias("n_positive"))
        )
        table.replace(updated_top_k.select(previous_top_k.columns), batch_id)

    job.each_batch(counts, process_batch, "update")
    return table.read()
