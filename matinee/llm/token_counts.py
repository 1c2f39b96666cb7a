"""Per-document token counts, computed by tokenizing each distinct pre-token once."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.tasks import limit_arrow_batches, share, split_batches
from matinee.llm.tokenizer import ByteBpe
from matinee.storage.scratch import materialize_with_cleanup

COMMON_PRE_TOKENS = 650_000
COMMON_BYTES = 16 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for each document without materializing its token ids.

    Each distinct pre-token is tokenized once, then joined to per-document pre-token frequencies
    and summed. To avoid skew from hot keys, the most frequent pre-tokens are broadcast, up to
    `COMMON_PRE_TOKENS` entries and `COMMON_BYTES` in total. The rest use a shuffle join; each is
    rarer than every broadcast pre-token, so it accounts for only a tiny fraction of the corpus.

    Null and empty texts count as 0, and long texts are never truncated. Rows with the same id,
    including duplicates and null ids, are summed into one row. Other columns are ignored, and
    empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    limit_arrow_batches(spark)
    tokenizer = share(spark, ByteBpe(tokenizer_path))
    vocabulary = materialize_with_cleanup(
        spark, partial(_build_vocabulary, texts, tokenizer)
    )
    frequencies = texts.mapInArrow(
        partial(
            _document_frequencies,
            tokenizer,
            share(spark, _common_token_counts(vocabulary)),
        ),
        "doc_id long, rare string, n long",
    )

    # Subtotal rows for common pre-tokens need no match; key them by doc_id to avoid null-key skew.
    join_key = F.coalesce("rare", F.col("doc_id").cast("string"))
    n_tokens = F.col("n") * F.when(F.col("rare").isNull(), 1).otherwise(
        F.col("n_pieces")
    )
    joined = frequencies.join(vocabulary, join_key == F.col("pre_token"), "left")
    token_counts = joined.select("doc_id", n_tokens.alias("n_tokens"))

    byte_counts = texts.select("doc_id", F.octet_length("text").alias("n_bytes"))
    partial_counts = byte_counts.unionByName(token_counts, allowMissingColumns=True)
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_bytes", "n_tokens")
    )
    return partial_counts.groupBy("doc_id").agg(*totals)


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    @F.arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return tokenizer.value.count_pieces(pre_tokens)

    return (
        texts.select("text")
        .mapInArrow(
            partial(_batch_frequencies, tokenizer), "pre_token string, n_uses long"
        )
        .groupBy("pre_token")
        .agg(F.sum("n_uses").alias("n_uses"))
        .withColumn("n_pieces", count_pieces("pre_token"))
    )


def _common_token_counts(vocabulary: DataFrame) -> dict[str, int]:
    """Map the most frequent pre-tokens to their token counts.

    The cutoff comes from a frequency histogram, which avoids sorting the vocabulary.
    """
    histogram = vocabulary.groupBy("n_uses").agg(
        F.count("*"), F.sum(F.octet_length("pre_token"))
    )
    histogram = histogram.orderBy(F.desc("n_uses")).take(COMMON_PRE_TOKENS + 1)
    n_uses, n_pre_tokens, n_bytes = np.array(histogram, np.int64).reshape(-1, 3).T
    over_limit = (n_pre_tokens.cumsum() > COMMON_PRE_TOKENS) | (
        n_bytes.cumsum() > COMMON_BYTES
    )
    cutoff = int(n_uses[over_limit].max(initial=0))
    common = (
        vocabulary.filter(F.col("n_uses") > cutoff)
        .select("pre_token", "n_pieces")
        .toArrow()
    )
    return dict(
        zip(*(column.to_numpy().tolist() for column in common.columns), strict=True)
    )


def _batch_frequencies(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = pc.value_counts(tokenizer.value.pre_tokens(batch["text"]).values)
        yield pa.record_batch(counts.flatten(), names=["pre_token", "n_uses"])


def _document_frequencies(
    tokenizer: Broadcast, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's rare pre-token frequencies.

    One extra row per document, with `rare` null, holds the token subtotal of its common pre-tokens.
    """
    for batch in split_batches(batches):
        pre_tokens = tokenizer.value.pre_tokens(batch["text"])
        encoded = pre_tokens.values.dictionary_encode()
        pair_keys = (
            pc.list_parent_indices(pre_tokens).to_numpy() << 32
            | encoded.indices.to_numpy()
        )
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        rows = unique_keys >> 32
        codes = unique_keys & 0xFFFFFFFF

        piece_counts = map(
            common.value.get, encoded.dictionary.to_numpy(False), itertools.repeat(0)
        )
        n_pieces = np.fromiter(piece_counts, np.int64)[codes]
        subtotals = np.bincount(rows, counts * n_pieces, len(batch)).astype(np.int64)
        ids = batch["doc_id"]
        names = ["doc_id", "rare", "n"]
        is_rare = n_pieces == 0
        yield pa.record_batch(
            [ids, pa.nulls(len(batch), pa.string()), subtotals], names
        )
        yield pa.record_batch(
            [
                ids.take(rows[is_rare]),
                encoded.dictionary.take(codes[is_rare]),
                counts[is_rare],
            ],
            names,
        )
