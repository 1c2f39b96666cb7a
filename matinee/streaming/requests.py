"""Streaming jobs that answer requests and track subsequent user activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.catalogue import find_movies_by_title
from matinee.analysis.requests import RECOMMENDATION_ROUTE, TITLE_ROUTE, filter_by_route
from matinee.analysis.reviews import REVIEW_COUNT_COLUMNS, compute_catalogue_sentiment
from matinee.functions.dates import period_index
from matinee.functions.stars import is_positive, is_valid_rating
from matinee.operators.joins import skew_join
from matinee.operators.timelines import sum_events_in_forward_window
from matinee.storage.scratch import materialize
from matinee.streaming.runner import TriggerConfig, StreamJob

FOLLOW_UP_WINDOW = timedelta(hours=168)


def stream_title_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Answer a stream of title requests, deduplicating retries by request ID.

    Review counts are materialized at job startup, and answers are appended to the `title_answers`
    directory. Unmatched titles get a null movie ID and null counts.
    """
    job = StreamJob("title_answers", spark, data_dir, output_dir, pace)
    sentiment = compute_catalogue_sentiment(
        job.data.movies, job.data.ratings, job.data.tags
    )
    title_lookup = materialize(
        find_movies_by_title(sentiment).select(
            "title", "movie_id", *REVIEW_COUNT_COLUMNS
        )
    )
    title_requests = job.source("requests").filter(F.col("route") == TITLE_ROUTE)
    answers = skew_join(
        title_requests.dropDuplicates(["request_id"]), title_lookup, "title", "left"
    )
    answers = answers.select("request_id", *title_lookup.columns)
    job.append({"title_answers": answers})
    return spark.read.schema(answers.schema).parquet(job.output.path("title_answers"))


def stream_request_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track whether users submit ratings in the week after a recommendation request.

    Requests and ratings can arrive out of order, so rating timestamps are stored in
    `rating_times`. Each micro-batch computes totals for new requests and for stored requests whose
    windows may contain new ratings, then upserts them into the `request_followups` table.
    """
    job = StreamJob("request_followups", spark, data_dir, output_dir, pace)
    sum_columns = ["n_ratings", "n_positive"]
    counts_schema = "user_id bigint, at timestamp, n_ratings bigint, n_positive bigint"
    rating_times = job.output.keyed_table(
        "rating_times", counts_schema, key=[], sorted_by="user_id"
    )
    followups = job.output.keyed_table(
        "request_followups",
        f"request_id bigint, {counts_schema}, first_rated_at timestamp",
        ["request_id"],
        sorted_by="user_id",
    )
    requests = filter_by_route(job.source("requests"), RECOMMENDATION_ROUTE).select(
        "request_id", "user_id", F.col("requested_at").alias("at")
    )
    ratings = (
        job.source("ratings")
        .filter(is_valid_rating())
        .select("user_id", "rated_at", F.lit(1), is_positive().cast("int"))
        .toDF("user_id", "at", *sum_columns)
    )

    def upsert_followups(batch_df: DataFrame, batch_id: int) -> None:
        new_ratings = rating_times.upsert(
            batch_df.filter(F.isnull("request_id")), batch_id
        )
        stored_requests = followups.near(new_ratings, before=batch_id).select(
            requests.columns
        )
        affected_requests = _filter_by_week_offsets(
            stored_requests, new_ratings, weeks=(-1, 0)
        )
        new_requests = batch_df.filter(F.isnotnull("request_id")).select(
            requests.columns
        )
        pending_requests = materialize(new_requests.union(affected_requests).distinct())
        candidate_ratings = _filter_by_week_offsets(
            rating_times.near(pending_requests), pending_requests, weeks=(0, 1)
        )
        totals = sum_events_in_forward_window(
            pending_requests,
            candidate_ratings,
            "user_id",
            sum_columns,
            FOLLOW_UP_WINDOW,
        )
        totals = totals.withColumnRenamed("first_at", "first_rated_at")
        followups.upsert(
            skew_join(pending_requests, totals, ["user_id", "at"]), batch_id
        )

    events = requests.unionByName(ratings, allowMissingColumns=True)
    job.each_batch(events.filter(F.isnotnull("at")), upsert_followups)
    return followups.read().drop("at")


def _filter_by_week_offsets(
    df: DataFrame, reference_df: DataFrame, weeks: tuple[int, int]
) -> DataFrame:
    """Keep rows at the given calendar-week offsets from any `reference_df` row for the same user."""
    week = period_index("at", FOLLOW_UP_WINDOW)
    target_week = F.explode(F.array(*(week + offset for offset in weeks)))
    join_keys = reference_df.select("user_id", target_week.alias("week")).distinct()
    matched_df = skew_join(
        df.withColumn("week", week), join_keys, ["user_id", "week"], "left_semi"
    )
    return matched_df.select(df.columns)
