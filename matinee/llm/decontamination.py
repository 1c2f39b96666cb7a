"""Detect benchmark passages in training documents using only built-in DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of each sliding
window. Identical windows have identical fingerprints, so no shared window is missed, while only
about 2/7 of a document's positions need a lookup.
"""

import string
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.corpus import document_key, with_document_key
from matinee.llm.sieve import bloom_prefilter
from matinee.operators.joins import skew_join
from matinee.storage.scratch import materialize

# List characters individually: Java regex checks a list with one lookup but needs a call per range.
SEPARATORS = "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme guaranteed to detect every shared sequence of `span` words."""

    span: int

    @property
    def gram(self) -> int:
        return (self.span + 1) // 2

    @property
    def width(self) -> int:
        return self.span - self.gram + 1

    def gram_hash(self, words: Column, start: Column) -> Column:
        return F.xxhash64(*(words[start + i] for i in range(self.gram)))

    def lowest(self, hashes: list[Column]) -> Column:
        return F.least(*hashes) if len(hashes) > 1 else hashes[0]

    def first_fingerprint(self, words: Column) -> Column:
        """Return the fingerprint of the first `span` words."""
        return self.lowest([self.gram_hash(words, F.lit(i)) for i in range(self.width)])

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return one row for each position `at` where the sliding window has a new minimum."""
        words = F.col("words")
        hashes = F.col("hashes")
        position = F.col("at")
        gram_starts = F.sequence(F.lit(0), F.size(words) - self.gram)
        min_evicted = F.get(hashes, position - 1) < F.col("fingerprint")
        incoming_is_min = hashes[position + self.width - 1] == F.col("fingerprint")
        return (
            docs.withColumn("last", F.size(words) - self.span)
            .withColumn(
                "hashes",
                self._if_long(F.transform(gram_starts, self._gram_hash_of_words)),
            )
            .withColumn("at", F.explode(self._if_long(F.sequence(F.lit(0), "last"))))
            .withColumn("fingerprint", self._minimum_from(position))
            .filter((position == 0) | incoming_is_min | min_evicted)
        )

    def extend(self, hits: DataFrame) -> DataFrame:
        """Expand each hit into one row per `start` of a window with that fingerprint."""
        starts = F.sequence("at", F.least(F.col("at") + self.width - 1, "last"))
        extended = hits.withColumn("start", F.explode(starts))
        return extended.filter(
            self._minimum_from(F.col("start")) == F.col("fingerprint")
        )

    def _gram_hash_of_words(self, start: Column) -> Column:
        return self.gram_hash(F.col("words"), start)

    def _minimum_from(self, start: Column) -> Column:
        return self.lowest([F.col("hashes")[start + i] for i in range(self.width)])

    def _if_long(self, value: Column) -> Column:
        """Return `value` if the document has at least `span` words, otherwise null.

        Avoids a filter, because predicate pushdown would repeat the tokenization.
        """
        return F.when(F.size("words") >= self.span, value)


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Return `(document, start, end, item_ids)` for each maximal span covered by benchmark windows.

    A window is `window_size` consecutive words of a benchmark row `(item_id, text)`, or all its
    words if it has fewer. Words are runs of digits, letters and non-ASCII characters, with A-Z
    lowercased. Offsets are zero-based word indices and `end` is exclusive. Every fingerprint match
    is verified against the actual words.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows and items
    count once. Items with a null ID still produce matches. Extra columns are ignored, and the
    result is empty if either input is empty.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_size))
    sizes_by_span = defaultdict(list)
    for (size,) in windows.select("size").distinct().take(window_size) or [
        (window_size,)
    ]:
        sizes_by_span[
            next(span for span in _winnowing_span_sizes(window_size) if span <= size)
        ].append(size)

    tokenized_docs = docs.select(document_key(), _extract_words("text").alias("words"))
    candidate_dfs = (
        _find_candidate_passages(tokenized_docs, windows, Winnowing(span), sizes)
        for span, sizes in sizes_by_span.items()
    )
    candidates = materialize(reduce(lambda acc, df: acc.union(df), candidate_dfs))
    return _merge_overlapping_spans(
        skew_join(candidates, windows, ["fingerprint", "passage"])
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Aggregate `find_contaminated_spans` into `(doc_id, n_words, n_hit, item_ids)` per row."""
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    hits_per_doc = (
        find_contaminated_spans(docs, benchmark, window_size)
        .groupBy("document")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            item_ids.alias("item_ids"),
        )
    )
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
    return (
        docs.select(document_key(), n_words.cast("long").alias("n_words"))
        .join(hits_per_doc, "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows flagged by `find_contaminated_spans` and return the rest unchanged."""
    spans = find_contaminated_spans(docs, benchmark, window_size)
    contaminated = materialize(spans.select("document").distinct())
    return (
        with_document_key(docs)
        .join(contaminated, "document", "left_anti")
        .select("row.*")
    )


def _extract_words(text_col: str) -> Column:
    lowercased = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(WORD_PATTERN), 0
    )


def _winnowing_span_sizes(window_size: int) -> list[int]:
    """Return span sizes by repeatedly halving `window_size`.

    Short items need denser fingerprints, and halving keeps the number of densities small.
    """
    return [window_size >> shift for shift in range(window_size.bit_length())]


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window_size + 1, F.lit(1)))
    fingerprints = (
        F.when(F.size(words) >= span, Winnowing(span).first_fingerprint(words))
        for span in _winnowing_span_sizes(window_size)
    )
    return (
        benchmark.select("item_id", _extract_words("text").alias("words"))
        .filter(F.size(words) > 0)
        .withColumn("start", F.explode(starts))
        .withColumn("words", F.slice(words, "start", window_size))
        .select(
            "item_id",
            F.size(words).alias("size"),
            F.coalesce(*fingerprints).alias("fingerprint"),
            F.array_join(words, " ").alias("passage"),
        )
        .distinct()
    )


def _find_candidate_passages(
    tokenized_docs: DataFrame,
    windows: DataFrame,
    winnowing: Winnowing,
    sizes: list[int],
) -> DataFrame:
    """Extract the passages around each fingerprint hit, so full texts are never shuffled."""
    target_windows = windows.filter(F.col("size").isin(sizes))
    hits = bloom_prefilter(
        winnowing.fingerprints(tokenized_docs), target_windows, "fingerprint"
    )
    passages = (
        F.array_join(F.slice("words", F.col("start") + 1, size), " ") for size in sizes
    )
    passage = F.explode(F.array(*passages)).alias("passage")
    return winnowing.extend(hits).select("document", "start", "fingerprint", passage)


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("end", F.col("start") + F.col("size"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("document", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .drop("run")
    )
