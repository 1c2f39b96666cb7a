"""Per-user time series operators whose group sizes are bounded by time range, not data volume."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.dates import floor_div, to_microseconds
from matinee.storage.scratch import materialize

TIME_BUCKET_SIZE = timedelta(minutes=10)


def sessionize_spans(
    spans: DataFrame, key: str, start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Add a per-key session id as `run`.

    A span opens a new session if it starts more than `max_gap` after all earlier spans have ended.
    Pre-aggregate events into spans per time bucket, so each key has at most one row per bucket.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    previous_max_end = F.max(F.unix_micros(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "_opens", F.unix_micros(start_col) - previous_max_end > to_microseconds(max_gap)
    )
    return flagged_spans.withColumn("run", F.count_if("_opens").over(window)).drop(
        "_opens"
    )


def sum_events_in_forward_window(
    queries: DataFrame,
    events: DataFrame,
    key: str,
    sum_cols: Sequence[str],
    duration: timedelta,
) -> DataFrame:
    """For each distinct `(key, at)` in `queries`, sum the key's events in `[at, at + duration)`.

    `events` has `(key, at, *sum_cols)`. The result has `(key, at, *sum_cols, first_at)`, with zeros
    and a null `first_at` for a window without events.

    To avoid a range join, both boundaries of each window are unioned with the events, and the
    window's total is the difference between the reverse cumulative sums at those boundaries. The
    sums run within short time buckets and then across buckets, so a hot key is partitioned by time.
    """
    at_micros = F.unix_micros("at")
    boundaries = queries.select(
        key,
        F.posexplode(F.array(at_micros, at_micros + to_microseconds(duration))).alias(
            "end", "instant"
        ),
    )
    timeline = materialize(
        events.select(
            key, at_micros.alias("instant"), at_micros.alias("next"), *sum_cols
        )
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy(
            key,
            "instant",
            floor_div(F.col("instant"), to_microseconds(TIME_BUCKET_SIZE)).alias(
                "slot"
            ),
        )
        .agg(
            F.bool_or(F.col("end") == 0).alias("opens"),
            F.bool_or(F.col("end") == 1).alias("closes"),
            F.min("next").alias("next"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_cols),
        )
    )

    descending_window = Window.partitionBy(key).orderBy(F.desc("slot"))
    later_buckets_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    later_bucket_sums = timeline.groupBy(key, "slot").agg(
        F.min(F.min("next")).over(later_buckets_window).alias("later_next"),
        *(
            F.sum(F.sum(name)).over(later_buckets_window).alias(f"later_{name}")
            for name in sum_cols
        ),
    )
    in_bucket_window = Window.partitionBy(key, "slot").orderBy(F.desc("instant"))
    in_bucket_sums = timeline.withColumns(
        {"next": F.min("next").over(in_bucket_window)}
        | {name: F.sum(name).over(in_bucket_window) for name in sum_cols}
    ).filter(F.col("opens") | F.col("closes"))

    signs = F.array_compact(
        F.array(F.when(F.col("opens"), 1), F.when(F.col("closes"), -1))
    )
    boundary_sums = in_bucket_sums.join(later_bucket_sums, [key, "slot"]).withColumn(
        "sign", F.explode(signs)
    )
    window_start = F.col("instant") - F.when(
        F.col("sign") < 0, to_microseconds(duration)
    ).otherwise(0)
    window_totals = boundary_sums.groupBy(key, window_start.alias("opened")).agg(
        F.min(F.least("next", "later_next")).alias("next"),
        *(
            F.sum(F.col("sign") * (F.col(name) + F.zeroifnull(f"later_{name}"))).alias(
                name
            )
            for name in sum_cols
        ),
    )
    first_at = F.when(
        F.col("next") < F.col("opened") + to_microseconds(duration),
        F.timestamp_micros("next"),
    )
    at = F.timestamp_micros("opened")
    return window_totals.select(
        key, at.alias("at"), *sum_cols, first_at.alias("first_at")
    )
