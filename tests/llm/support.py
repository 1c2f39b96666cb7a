"""Synthetic documents and helpers for the corpus operator tests."""

import os
import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matinee.llm.tokenizer import DEFAULT_FILE
from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document row start end length size count rank score words shingle digest spans found segment "
    "part ids offset n n_tokens pre_token passage component_id fingerprint lines leaves cell _slot"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 !!",
    "İstanbul ΟΔΟΣ 😀 한글 é\x00end",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text, ...)` rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        create_df(spark, f"doc_id bigint, text string{extra_schema}", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def generate_words(
    n_words: int, seed: int, syllables: str = "ba de fi go hu ka le mi no pu"
) -> list[str]:
    choices = random.Random(seed).choices
    return ["".join(choices(syllables.split(), k=3)) for _ in range(n_words)]


def generate_text(n_words: int, seed: int, **kwargs: str) -> str:
    return " ".join(generate_words(n_words, seed, **kwargs))


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def library_ids(text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text with the `tokenizers` library."""
    return _library().encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
