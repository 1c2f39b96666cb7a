"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Follows Gupta and Ho (1999), with the longest chunk fixed first as in Fleszar and Hindi (2002).
The algorithm needs only a histogram of chunk lengths, so the size of the packing plan is bounded
regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.tasks import limit_arrow_batches, share, split_batches
from matinee.llm.tokenizer import ID_TYPE, ByteBpe
from matinee.operators.partitioning import hash_block_id, shuffle_partition_count
from matinee.storage.scratch import materialize


class PlacementRun(NamedTuple):
    """The placement of `n_pieces` equal-length chunks across consecutive sequences.

    `position` is a global token offset across all sequences. The first `per_sequence` chunks are
    placed contiguously from there, and the same layout repeats in subsequent sequences.
    """

    length: int
    first_rank: int
    n_pieces: int
    position: int
    per_sequence: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to `capacity` tokens.

    Returns one row per chunk: `(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`.

    Each document is encoded as its token ids followed by `end_id`, stored in `ids` as little-endian
    32-bit integers. Full chunks get their own sequence, and remainders are packed together.
    Remainders whose best packing needs more than `max_padding` padding tokens are concatenated and
    split at sequence boundaries, so at most one sequence exceeds that limit. Sequence ids are unique
    but not consecutive.

    Every row is packed without truncation, including duplicates and rows with a null id. A null or
    empty text is encoded as just `end_id`. Chunks of equal length are interchangeable. Other columns
    are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    chunk_batches = partial(
        _chunk_documents, share(spark, ByteBpe(tokenizer_path)), capacity, end_id
    )
    chunks = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            chunk_batches,
            "doc_id long, start long, length long, ids binary, doc_tokens long",
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    remainders = chunks.filter(F.col("length") < capacity)

    length_counts = dict(remainders.groupBy("length").count().take(capacity))
    runs, n_shared_sequences = plan_sequences(length_counts, capacity, max_padding)
    columns = np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T
    plan = spark.createDataFrame(pa.table(list(columns), names=PlacementRun._fields))

    full_chunks = chunks.filter(F.col("length") == capacity).withColumns(
        {
            "sequence_id": F.col("serial") + n_shared_sequences,
            "offset": F.lit(0).cast("long"),
        }
    )
    return full_chunks.drop("serial").unionByName(
        _place_chunks(_index_chunks_by_length(remainders), plan, capacity)
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int, max_padding: int
) -> tuple[list[PlacementRun], int]:
    """Return the placement runs and number of sequences for a histogram of chunk lengths.

    Each packing is repeated until too few chunks of one of its lengths remain, so the number of runs
    depends on the capacity rather than on the counts.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    runs, unpacked_counts, position = [], {}, 0
    while remaining:
        packing = find_best_packing(remaining, capacity)
        if capacity - sum(packing.elements()) > max_padding:
            unpacked_counts[max(packing)] = remaining.pop(max(packing))
            continue
        repeats = min(remaining[length] // n for length, n in packing.items())
        run_start = position
        for length, n in packing.items():
            runs.append(
                PlacementRun(
                    length,
                    length_counts[length] - remaining[length],
                    n * repeats,
                    run_start,
                    n,
                )
            )
            run_start += length * n
        remaining -= {length: n * repeats for length, n in packing.items()}
        position += repeats * capacity

    for length, n in unpacked_counts.items():
        runs.append(PlacementRun(length, length_counts[length] - n, n, position, n))
        position += length * n
    return runs, -(-position // capacity)


def find_best_packing(remaining: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return chunk counts by length for the fullest sequence containing the longest remaining chunk.

    Solves subset sum with a bitset: bit `s` of `reachable` is set if a subset of the chunks tried so
    far sums to `s`. Long chunks are tried first, saving short ones for gaps that only they can fill.
    """
    longest = max(remaining)
    free_space = capacity - longest
    reachable, history = 1, []
    for length in sorted(
        (length for length in remaining if length <= free_space), reverse=True
    ):
        for _ in range(
            min(remaining[length] - (length == longest), free_space // length)
        ):
            history.append((length, reachable))
            reachable = (reachable | reachable << length) & ((2 << free_space) - 1)
        if reachable >> free_space:
            break

    packing = Counter([longest])
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            packing[length] += 1
            total -= length
    return packing


def _chunk_documents(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        encoded = tokenizer.value.encode(batch["text"])
        doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.values.to_numpy(), doc_offsets[1:], end_id
        ).astype(ID_TYPE)
        doc_tokens = np.diff(doc_offsets) + 1

        chunk_starts = [
            (row, start)
            for row, n in enumerate(doc_tokens)
            for start in range(0, n, capacity)
        ]
        rows, starts = np.array(chunk_starts).T
        lengths = np.minimum(doc_tokens[rows] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "ids": [
                    chunk.tobytes()
                    for chunk in np.split(token_ids, np.cumsum(lengths)[:-1])
                ],
                "doc_tokens": doc_tokens[rows],
            }
        )


def _index_chunks_by_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based `rank` per length, salting the window since one length may hold most chunks."""
    chunks = chunks.withColumn(
        "lane", hash_block_id("serial", shuffle_partition_count(chunks.sparkSession))
    )
    bucket_counts = chunks.groupBy("length", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("serial")) - 1
    )
    joined = chunks.join(
        bucket_counts.withColumn("before", bucket_offset), ["length", "lane"]
    )
    return joined.withColumn("rank", F.col("before") + rank_in_bucket)


def _place_chunks(chunks: DataFrame, plan: DataFrame, capacity: int) -> DataFrame:
    length = F.col("length")
    rank_in_run = F.col("rank") - F.col("first_rank")
    sequence_in_run = F.call_function("div", rank_in_run, F.col("per_sequence"))
    position = (
        F.col("position")
        + sequence_in_run * capacity
        + rank_in_run % F.col("per_sequence") * length
    )
    head_length = F.least(length, capacity - position % capacity)

    def slice_chunk(token_offset: Column, n_tokens: Column) -> Column:
        first_byte, n_bytes = (
            (count * ID_TYPE.itemsize).cast("int") for count in (token_offset, n_tokens)
        )
        return F.struct(
            (F.col("start") + token_offset).alias("start"),
            n_tokens.alias("length"),
            F.substring("ids", first_byte + 1, n_bytes).alias("ids"),
            F.call_function("div", position + token_offset, F.lit(capacity)).alias(
                "sequence_id"
            ),
            ((position + token_offset) % capacity).alias("offset"),
        )

    slices = F.array(
        slice_chunk(F.lit(0), head_length),
        slice_chunk(head_length, length - head_length),
    )
    return (
        chunks.join(F.broadcast(plan), "length")
        .filter((rank_in_run >= 0) & (rank_in_run < F.col("n_pieces")))
        .select("doc_id", "doc_tokens", F.inline(slices))
        .filter(length > 0)
    )
