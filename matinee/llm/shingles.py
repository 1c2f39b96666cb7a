"""Word shingle sets and prefix-filter signatures for set similarity joins."""

import bisect
import itertools
import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from matinee.llm.tasks import limit_arrow_batches, split_batches

# Shingles with a frequency above the first limit are indexed in pairs; above the second, triples.
FREQUENCY_LIMITS = (32, 1024)
MISSES_PER_CLASS = 4
SETS_PER_BATCH = 256


def build_shingle_sets(
    texts: DataFrame, n_words: int, share: Fraction = Fraction(1)
) -> DataFrame:
    """Map `(doc_id, text)` to `(doc_id, size, digest, shingles)`, with shingles as 64-bit hashes.

    `size` and the 128-bit `digest` describe the full set. `shingles` keeps only hashes in the
    lowest `share` of the hash range, so sampling is consistent across sets.
    """
    limit_arrow_batches(texts.sparkSession)
    max_hash = math.ceil(min(share, 1) * (2**64 - 1)) - 2**63
    schema = "doc_id long, size long, digest binary, shingles array<long>"
    return texts.mapInArrow(partial(_shingle_batches, n_words, max_hash), schema)


def build_prefix_index(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode `(doc_id, size, n_own, shingles, frequencies)` into one row per prefix signature."""
    schema = "doc_id long, size long, n_own long, signature long, max_partner long"
    return shingle_sets.mapInArrow(partial(_signature_batches, threshold), schema)


def prefix_signatures(
    size: int, shingles: Sequence[int], frequencies: Sequence[int], threshold: Fraction
) -> dict[int, int]:
    """Map each signature to the largest candidate set size for which it can be the first match.

    `shingles` holds the shingles shared with other sets, rarest first. Frequent shingles are
    partitioned into classes, each indexed by its k-combinations (Wang et al., 2016). Two sets can
    share up to k - 1 shingles of a class without sharing a signature, so the prefix is extended
    until it implies more mismatches than the threshold allows. The class count grows with set size
    to limit the number of combinations, so a set generates signatures for every size band that a
    smaller candidate could fall in.
    """
    min_overlap = math.ceil(threshold * size)
    numerator, denominator = threshold.as_integer_ratio()
    size_bounds: dict[int, int] = {}
    for band in range(min_overlap.bit_length(), size.bit_length() + 1):
        n_classes = _class_count(band, threshold)
        classes = defaultdict(list)
        max_overlap = len(shingles)
        for shingle, frequency in zip(shingles, frequencies, strict=True):
            if max_overlap < min_overlap:
                break
            if n_classes and (
                n_others := bisect.bisect_left(FREQUENCY_LIMITS, frequency)
            ):
                class_members = classes[n_others, shingle % n_classes]
                combinations = itertools.combinations(class_members, n_others)
                signatures = [
                    reduce(operator.xor, others, shingle) for others in combinations
                ]
                class_members.append(shingle)
            else:
                signatures = [shingle]
            max_candidate_size = (
                max_overlap * (numerator + denominator) // numerator - size
            )
            for signature in signatures:
                size_bounds[signature] = max(
                    max_candidate_size, size_bounds.get(signature, 0)
                )
            max_overlap -= bool(signatures)
    return size_bounds


def _class_count(band: int, threshold: Fraction) -> int:
    """Return a class count low enough that similar sets must share a full combination.

    Returns 0 if the sets in this size band are too small.
    """
    numerator, denominator = threshold.as_integer_ratio()
    target_count = max(
        1, ((denominator - numerator) << band) // (denominator * MISSES_PER_CLASS)
    )
    min_overlap = -(-(numerator << (band - 1)) // denominator)
    return min(target_count, (min_overlap - 1) // sum(range(len(FREQUENCY_LIMITS) + 1)))


def _signature_batches(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start in range(0, len(input_batch), SETS_PER_BATCH):
            batch = input_batch[start : start + SETS_PER_BATCH]
            arrays = (
                batch[name].to_numpy(False) for name in ("shingles", "frequencies")
            )
            size_bounds = [
                prefix_signatures(
                    size, shingles.tolist(), frequencies.tolist(), threshold
                )
                for size, shingles, frequencies in zip(
                    batch["size"].tolist(), *arrays, strict=True
                )
            ]
            pairs = np.array(
                [pair for bounds in size_bounds for pair in bounds.items()], np.int64
            )
            signatures, max_candidate_sizes = pairs.reshape(-1, 2).T
            row_indices = np.repeat(
                np.arange(len(batch)), [len(bounds) for bounds in size_bounds]
            )
            yield (
                batch.select(["doc_id", "size", "n_own"])
                .take(row_indices)
                .append_column("signature", pa.array(signatures))
                .append_column("max_partner", pa.array(max_candidate_sizes))
            )


def _shingle_batches(
    n_words: int, highest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = list(_sorted_shingle_sets(batch["text"], n_words))
        sampled = [
            hashes[: hashes.searchsorted(highest, side="right")]
            for hashes in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(hashes) for hashes in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                ],
                "shingles": pa.array(sampled, pa.list_(pa.int64())),
            }
        )


def _sorted_shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False))
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]

    # `ngram_hashes[n - 1][i]` is the hash of the n-gram starting at word i.
    ngram_hashes = [word_hashes]
    for n in range(1, n_words):
        ngram_hashes.append(pd.util.hash_array(ngram_hashes[-1][:-1]) + word_hashes[n:])
    start = 0
    for n in pc.list_value_length(words).fill_null(0).tolist():
        width = min(max(n, 1), n_words)
        shingles = np.sort(
            ngram_hashes[width - 1][start : start + n - width + 1].view(np.int64)
        )
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        start += n
