"""Streaming per-user metrics: rating tendency and rating sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.analysis.users import filter_by_users
from matinee.functions.dates import period_index
from matinee.functions.stars import has_rating, is_valid_dated_rating, tendency
from matinee.operators.timelines import sessionize_spans
from matinee.storage.scratch import materialize
from matinee.streaming.runner import TriggerConfig, StreamJob

SESSION_GAP = timedelta(minutes=30)


def stream_user_tendency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each user's running mean rating and tendency into the `live_user_tendency` table."""
    job = StreamJob("user_tendency", spark, data_dir, output_dir, pace)
    table = job.output.keyed_table(
        "live_user_tendency",
        "user_id bigint, n_ratings bigint, mean_rating double, tendency string, "
        "last_rated_at timestamp",
        ["user_id"],
    )
    user_stats = (
        job.source("ratings")
        .filter(F.isnotnull("user_id") & has_rating())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            tendency(F.avg("rating")).alias("tendency"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    job.each_batch(user_stats, table.upsert, "update")
    return table.read()


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each user's ratings, ending a session after more than 30 minutes of inactivity.

    Spark's session windows either drop late rows or emit every session in every batch, so sessions
    are merged in the `rating_sessions` table instead. Each micro-batch is pre-aggregated into
    30-minute tumbling windows, within which no gap can exceed the limit. These partial sessions are
    merged with the same users' stored sessions, and only new or changed sessions are written.
    """
    job = StreamJob("rating_sessions", spark, data_dir, output_dir, pace)
    key_columns = ["user_id", "started_at"]
    table = job.output.keyed_table(
        "rating_sessions",
        "user_id bigint, started_at timestamp, ended_at timestamp, n_ratings bigint, "
        "mean_rating double",
        key_columns,
        sorted_by="user_id",
    )

    def merge_sessions(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = (
            batch_df.groupBy(
                "user_id", period_index("rated_at", SESSION_GAP).alias("slot")
            )
            .agg(
                F.min("rated_at").alias("started_at"),
                F.max("rated_at").alias("ended_at"),
                F.count("*").alias("n_ratings"),
                F.avg("rating").alias("mean_rating"),
                F.lit(True).alias("is_new"),
            )
            .drop("slot")
        )
        batch_users = batch_df.select("user_id").distinct()
        stored_sessions = materialize(
            filter_by_users(table.near(batch_users, before=batch_id), batch_users)
        )
        spans = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
            partial_sessions
        )
        rating_sum = F.sum(F.col("mean_rating") * F.col("n_ratings"))
        sessions = (
            sessionize_spans(spans, "user_id", "started_at", "ended_at", SESSION_GAP)
            .groupBy("user_id", "run")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_ratings").alias("n_ratings"),
                (rating_sum / F.sum("n_ratings")).alias("mean_rating"),
                F.bool_or("is_new").alias("is_touched"),
            )
        )
        superseded_sessions = stored_sessions.join(sessions, key_columns, "left_anti")
        table.upsert(
            sessions.filter("is_touched"), batch_id, removed=superseded_sessions
        )

    job.each_batch(
        job.source("ratings").filter(is_valid_dated_rating()), merge_sessions
    )
    return table.read()
