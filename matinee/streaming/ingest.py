"""Streaming ingestion of delivered rating lines."""

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.lines import RATING_COLUMNS, parse_rating_lines, get_rejected_lines
from matinee.streaming.runner import TriggerConfig, StreamJob


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest rating lines into a typed table, deduplicating however late a duplicate arrives.

    Ratings are appended to the `ingested_ratings` folder, and invalid lines to `ingest_quarantine`.
    """
    job = StreamJob("ingest_ratings", spark, data_dir, output_dir, trigger)
    parsed_df = parse_rating_lines(job.source("rating_lines"))
    ratings = parsed_df.filter("is_valid").select(*RATING_COLUMNS).dropDuplicates()
    job.append(
        {
            "ingested_ratings": ratings,
            "ingest_quarantine": get_rejected_lines(parsed_df),
        }
    )
    return spark.read.schema(ratings.schema).parquet(
        job.output.path("ingested_ratings")
    )
