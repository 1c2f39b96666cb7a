"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and all but the last preserve the input
columns. See each stage's operator for how it handles nulls, empty and long texts, ties, duplicate
rows and empty tables. Extra columns are passed through regardless of their names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.llm.corpus import read_table
from matinee.llm.credentials import redact_secrets
from matinee.llm.decontamination import drop_contaminated
from matinee.llm.jaccard import drop_near_duplicates
from matinee.llm.language import fit_languages, keep_known_languages
from matinee.llm.queries import BENCHMARK_WINDOW, build_packing_manifest
from matinee.storage.scratch import materialize_with_cleanup


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the corpus languages.

    `lang` may be null: rows are classified by text alone, so duplicates get the same result.
    """
    return keep_known_languages(docs, fit_languages(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate group.

    Near-duplicates have a Jaccard similarity of at least 0.8 on five-word shingles. Texts that are
    null or have no words never match and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the `benchmark` table, keeping null texts and those with no words."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. All other text, including nulls, is unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, returning one row per segment. Null or empty text yields only an end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
