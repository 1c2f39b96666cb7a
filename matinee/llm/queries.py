"""Queries that run each operator with production settings on the full tables of a corpus."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.chat import ChatTemplate, chat_windows, split_by_conversation_length
from matinee.llm.corpus import read_table
from matinee.llm.credentials import STRONG_PATTERNS, find_secrets
from matinee.llm.decontamination import contamination_report
from matinee.llm.jaccard import jaccard_groups
from matinee.llm.language import fit_languages
from matinee.llm.licences import identify_licences
from matinee.llm.neighbours import nearest_neighbours
from matinee.llm.packing import pack_documents
from matinee.llm.tasks import split_batches
from matinee.llm.token_counts import count_tokens
from matinee.llm.toxicity import fit_toxicity

SEQUENCE_TOKENS = 1024
SHINGLE_WORDS, MIN_JACCARD = 4, 0.85
BENCHMARK_WINDOW = 10
TOXICITY_THRESHOLD = 0.3

DIGESTS_PER_BATCH = 4096
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss targets parsed from the output.

    Hashing is sequential, so each conversation's windows stream through a single task in order.
    Only conversations formatted in multiple segments need a shuffle to colocate their windows.
    """

    def digest_windows(windows: DataFrame) -> DataFrame:
        return windows.mapInArrow(
            _digest_conversations, from_arrow_schema(DIGEST_SCHEMA)
        )

    short_df, long_df = map(chat_windows, split_by_conversation_length(turns))
    sorted_df = long_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "window"
    )
    return digest_windows(short_df).union(digest_windows(sorted_df))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MIN_JACCARD
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of strong secret matches per document, plus all match spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    strong_kinds = [pattern.name for pattern in STRONG_PATTERNS]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing licence and all licences detected in it."""
    return identify_licences(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those longer than a training sequence."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination_report(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding one of four folds out of training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold_id(4) == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and replace each chunk's token ids with a CRC32 checksum."""
    chunks = pack_documents(docs, capacity=SEQUENCE_TOKENS)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    prediction = fit_languages(docs.where(~held_out)).guess(spark)
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    windows = (
        window for batch in split_batches(batches) for window in batch.to_pylist()
    )
    conversations = itertools.groupby(windows, lambda window: window["conv_id"])
    for rows in itertools.batched(
        itertools.starmap(_digest_conversation, conversations), DIGESTS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(rows), DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in ChatTemplate.parse(window["text"])[window["n_repeated"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = ChatTemplate.unescape(window["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
