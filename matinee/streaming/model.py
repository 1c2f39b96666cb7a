"""Streaming error monitoring and online training for the factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.dates import utc_day
from matinee.functions.stars import PAIR_KEYS, is_valid_dated_rating
from matinee.models.factors import FactorModel, error_sums, error_metrics_from_sums
from matinee.models.online import OnlineModel
from matinee.operators.totals import totals_by
from matinee.sources.dataset import Dataset
from matinee.streaming.runner import TriggerConfig, StreamJob


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor the stored model's coverage and error by UTC day to detect when it needs retraining.

    Each micro-batch's sums are added to the `daily_model_error` table. Scoring runs per micro-batch
    so that the joins can be planned for that batch's size and key skew.
    """
    job = StreamJob("model_error", spark, data_dir, output_dir, trigger)
    model = FactorModel.stored_in(job.data, model_dir)
    table = job.output.table(
        "daily_model_error",
        "day date, n_ratings bigint, n_scored bigint, squared double, absolute double, "
        "rmse double, mae double",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rating_counts = batch_df.groupBy("day").agg(F.count("*").alias("n_ratings"))
        errors = model.score(batch_df).groupBy("day").agg(*error_sums())
        deltas = rating_counts.unionByName(errors, allowMissingColumns=True).fillna(0)
        totals = totals_by(
            table.read(before=batch_id).drop("rmse", "mae").unionByName(deltas), "day"
        )
        table.replace(totals.select("*", *error_metrics_from_sums()), batch_id)

    ratings = job.source("ratings").filter(is_valid_dated_rating())
    job.each_batch(
        ratings.select(*PAIR_KEYS, "rating", utc_day("rated_at").alias("day")),
        process_batch,
    )
    return table.read().drop("squared", "absolute")


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    model_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Train the factor model online on incoming ratings, publishing one version per micro-batch.

    Version 0 is the stored model. Versions are written to `online_model` in the output folder,
    where `OnlineModel` reads them and their error history. Returns the latest version: each user
    and movie vector, the ratings it was trained on, and the version that last updated it.

    `history_dir` is an input folder with the ratings that the stored model was trained on. Without
    it, vectors are regularised towards their stored values instead.
    """
    job = StreamJob("model_updates", spark, data_dir, output_dir, trigger)
    base_model = FactorModel.stored_in(job.data, model_dir)
    model = OnlineModel(spark, job.output.path("online_model"), base_model.n_factors)
    model.start_from(
        base_model, Dataset(spark, history_dir).ratings if history_dir else None
    )
    job.each_batch(
        job.source("ratings"),
        lambda batch_df, batch_id: model.learn(batch_df, batch_id + 1),
    )
    return model.vectors()
