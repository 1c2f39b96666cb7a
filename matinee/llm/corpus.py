"""Helpers for reading corpus tables, building document keys and normalizing text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Return the composite key `document`, built from `doc_id` and a hash of the text.

    Joining on this key matches results to their exact source rows, even when `doc_id` is null or
    duplicated.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return `(document, row)`, nesting the input columns in `row` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def normalize_letters(text: Column | str) -> Column:
    """Lowercase the text and replace each run of non-letters with a space, preserving accents."""
    return F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "
    )
