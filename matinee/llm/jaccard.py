"""An exact Jaccard self-join on word shingles, producing near-duplicate links or groups.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count shingle frequencies and prune sets with too many singletons (shingles in no other set).
3. Index the remaining sets by their prefix signatures: single rare shingles and combinations of
   frequent ones.
4. Verify pairs that share a signature. Grouping only needs to verify pairs in different
   components, so a large group is connected through a few pivots without comparing all its pairs.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.shingles import build_prefix_index, build_shingle_sets
from matinee.llm.sieve import bloom_prefilter
from matinee.operators.components import connected_components
from matinee.operators.joins import skew_join
from matinee.operators.partitioning import hash_block_id, explode_block_ids
from matinee.operators.ranking import first_per_group
from matinee.storage.scratch import materialize, materialize_with_cleanup

PAIRS_PER_ENTRY = 2
COMPONENTS_PER_LANE = 512


def jaccard_groups(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents, returning `(doc_id, n_shingles, component_id)`.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains
    every sequence of `n_words` words, or a single shingle of all its words if it has fewer. Two
    documents are linked when their Jaccard similarity is greater than or equal to `threshold`.
    `component_id` is the lowest ID in the document's connected component.

    Null or blank texts have an empty set and no links; long texts are not truncated. Rows with the
    same ID are deduplicated to one of their texts, and rows with a null ID are dropped. Extra
    columns are ignored, and empty input produces empty output.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _build_groups(docs, n_words, _to_fraction(threshold))
    )


def jaccard_links(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the links underlying `jaccard_groups` as `(doc_id, other_id, similarity)`.

    `other_id` is always the lower ID. Documents with identical sets each have one link, with
    similarity 1, to the lowest ID among them. That document represents them in links to other sets,
    all of which are returned. The number of links can grow quadratically with group size, so prefer
    `jaccard_groups` for deduplication.

    Nulls, empty and long texts, ties, duplicate rows, extra columns and empty input are handled as
    in `jaccard_groups`.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _build_links(docs, n_words, _to_fraction(threshold))
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest ID, unchanged, from each group found by `jaccard_groups`."""
    groups = jaccard_groups(docs, n_words, threshold)
    representatives = groups.filter(F.col("doc_id") == F.col("component_id"))
    representative_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        representatives, "doc_id", "left_semi"
    )
    return first_per_group(
        representative_rows, ["doc_id"], [F.xxhash64("row.text")]
    ).select("row.*")


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_groups(docs: DataFrame, n_words: int, threshold: Fraction) -> DataFrame:
    doc_digests, representatives, sets = _build_distinct_sets(docs, n_words, threshold)
    labels = representatives.join(_find_components(sets, threshold), "doc_id", "left")
    labels = materialize(
        labels.select("digest", F.coalesce("component", "doc_id").alias("first"))
    )
    return skew_join(doc_digests, labels, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("component_id"),
    )


def _build_links(docs: DataFrame, n_words: int, threshold: Fraction) -> DataFrame:
    doc_digests, representatives, sets = _build_distinct_sets(docs, n_words, threshold)
    duplicate_links = (
        skew_join(
            doc_digests,
            representatives.select("digest", F.col("doc_id").alias("other_id")),
            "digest",
        )
        .filter(F.col("doc_id") != F.col("other_id"))
        .select("doc_id", "other_id", F.lit(1.0).alias("similarity"))
    )
    entries = _entries(sets, threshold)
    entries = _join_buckets(entries, materialize(_find_unresolved_buckets(entries)))
    return duplicate_links.union(
        _verified(_pairs_across_components(entries), sets, threshold)
    )


def _build_distinct_sets(
    docs: DataFrame, n_words: int, threshold: Fraction
) -> tuple[DataFrame, ...]:
    """Return document digests, the lowest ID per digest, and linkable sets' shared shingles."""
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle must have a word."
        )
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sampled_sets = materialize(
        build_shingle_sets(texts, n_words, share=2 * (1 - threshold))
    )
    doc_digests = materialize(
        first_per_group(sampled_sets.drop("shingles"), ["doc_id"], ["digest"])
    )
    representatives = materialize(
        doc_digests.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    linkable = materialize(
        _filter_linkable_sets(sampled_sets, representatives, threshold)
    )
    full_sets = build_shingle_sets(bloom_prefilter(texts, linkable, "doc_id"), n_words)
    full_sets = full_sets.join(linkable, ["doc_id", "digest"], "left_semi")
    full_sets = materialize(first_per_group(full_sets, ["doc_id", "digest"], ["size"]))
    return (
        doc_digests,
        representatives,
        materialize(_shared_shingles(full_sets, threshold)),
    )


def _filter_linkable_sets(
    sampled_sets: DataFrame, representatives: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune sets whose sample already has too many singleton shingles to meet the threshold.

    Sampling a hash range twice the allowed mismatch fraction prunes nearly every non-duplicate
    text at a fraction of the shuffle cost. The remaining sets are counted in full in the next step.
    """
    singleton_counts = (
        sampled_sets.join(representatives, ["doc_id", "digest"], "left_semi")
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    set_stats = representatives.join(singleton_counts, "doc_id", "left").fillna(
        {"n_own": 0}
    )
    is_linkable = _meets_threshold(
        F.col("size") - F.col("n_own"), F.col("size"), threshold
    )
    return set_stats.filter(is_linkable).select("doc_id", "digest")


def _shared_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's shared shingles, rarest first, dropping sets with too few to link."""
    occurrences = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = materialize(
        occurrences.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    return (
        skew_join(occurrences, frequencies, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
        .filter(_meets_threshold(F.size("shared"), F.col("size"), threshold))
        .select(
            "doc_id",
            "size",
            (F.col("size") - F.size("shared")).alias("n_own"),
            F.col("shared.shingle").alias("shingles"),
            F.col("shared.count").alias("frequencies"),
        )
    )


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(doc_id, component)` for sets with at least one link.

    While many pairs are unresolved, each bucket compares one pivot with its other sets and then
    removes it. Once few pairs remain, or an iteration fails to halve them, the rest are verified in
    one pass. Any two sets sharing a signature are therefore compared, pruned by size or
    transitively connected.
    """
    entries = _entries(sets, threshold)
    components = entries.select("doc_id", "component").limit(0)
    prev_n_pairs = math.inf
    while True:
        buckets = materialize(_find_unresolved_buckets(entries))
        n_entries, n_pairs = buckets.agg(F.sum("n_entries"), F.sum("n_pairs")).first()
        if not n_pairs:
            return components
        entries = _join_buckets(entries, buckets)

        is_final_pass = (
            n_pairs <= PAIRS_PER_ENTRY * n_entries or 2 * n_pairs > prev_n_pairs
        )
        pairs = (
            _pairs_across_components(entries)
            if is_final_pass
            else _pairs_with_pivots(entries)
        )
        links = _verified(pairs, sets, threshold).drop("similarity").union(components)
        components = connected_components(links).withColumnRenamed("node", "doc_id")
        if is_final_pass:
            return components

        prev_n_pairs = n_pairs
        entries = (
            entries.filter(F.col("doc_id") != F.col("pivot.doc_id"))
            .drop("pivot", "n_lanes", "component")
            .join(components, "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id"))
        )


def _entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    return materialize(build_prefix_index(sets, threshold)).withColumn(
        "component", F.col("doc_id")
    )


def _join_buckets(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    n_lanes = F.ceil(F.col("n_components") / COMPONENTS_PER_LANE).alias("n_lanes")
    buckets = buckets.select("signature", "pivot", n_lanes)
    return materialize(skew_join(entries, buckets, "signature"))


def _find_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Find signatures shared by multiple components.

    Each bucket's pivot is the set with the fewest singleton shingles.
    """
    pivot = F.struct("n_own", "doc_id", "size", "max_partner", "component")
    n = F.col("n").cast("double")
    return (
        entries.groupBy("signature", "component")
        .agg(F.count("*").alias("n"), F.min(pivot).alias("pivot"))
        .groupBy("signature")
        .agg(
            F.count("*").alias("n_components"),
            F.sum("n").alias("n_entries"),
            ((F.sum(n) * F.sum(n) - F.sum(n * n)) / 2).alias("n_pairs"),
            F.min("pivot").alias("pivot"),
        )
        .filter(F.col("n_components") > 1)
    )


def _pairs_with_pivots(entries: DataFrame) -> DataFrame:
    return entries.filter(_is_candidate_pair("pivot")).select(
        "doc_id", F.col("pivot").alias("other")
    )


def _pairs_across_components(entries: DataFrame) -> DataFrame:
    """Generate candidate pairs of sets that share a signature but are in different components.

    Components are matched on size bounds first, so large ones are only expanded for likely matches.
    Hot signatures are salted with `lane` to spread their components across tasks.
    """

    def get_size_bounds(df: DataFrame) -> DataFrame:
        return df.groupBy("signature", "component", "n_lanes").agg(
            F.min("size").alias("size"), F.max("max_partner").alias("max_partner")
        )

    def nest_as_other(
        *keys: Column | str, extra_cols: tuple[str, ...] = ()
    ) -> list[Column | str]:
        return [
            *keys,
            F.struct("component", "size", "max_partner", *extra_cols).alias("other"),
        ]

    join_keys = ["signature", "component"]
    smaller_entries = entries.filter(F.col("size") <= F.col("max_partner"))
    salted = get_size_bounds(entries).withColumn(
        "lane", hash_block_id("component", F.col("n_lanes"))
    )
    replicated = get_size_bounds(smaller_entries).withColumn(
        "lane", explode_block_ids(F.col("n_lanes"))
    )
    component_pairs = salted.join(
        replicated.select(nest_as_other("signature", "lane")), ["signature", "lane"]
    )
    component_pairs = component_pairs.filter(_is_candidate_pair("other")).select(
        *join_keys, "other"
    )
    probes = skew_join(entries, component_pairs, join_keys).filter(
        _is_candidate_pair("other")
    )
    probes = probes.select(
        nest_as_other("signature", "other.component", extra_cols=("doc_id",))
    )
    pairs = skew_join(smaller_entries, probes, join_keys, keys_from=entries)
    return pairs.filter(_is_candidate_pair("other")).select("doc_id", "other")


def _is_candidate_pair(other_col: str) -> Column:
    return (
        (F.col("component") != F.col(other_col)["component"])
        & (F.col("size") <= F.col(other_col)["max_partner"])
        & (F.col(other_col)["size"] <= F.col("max_partner"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(a, b, similarity)` for candidate pairs that meet the threshold.

    Uses skew joins because a large group's pivot is a hot key.
    """

    def build_join_side(name: str) -> DataFrame:
        shingle_set = F.struct("size", "shingles").alias(f"of_{name}")
        return sets.select(F.col("doc_id").alias(name), shingle_set)

    id_cols = ("doc_id", "other.doc_id")
    pairs = pairs.select(
        F.greatest(*id_cols).alias("a"), F.least(*id_cols).alias("b")
    ).distinct()
    pairs = materialize(pairs)
    overlap = F.size(F.array_intersect("of_a.shingles", "of_b.shingles"))
    total_size = F.col("of_a.size") + F.col("of_b.size")
    return (
        skew_join(
            skew_join(pairs, build_join_side("a"), "a"),
            build_join_side("b"),
            "b",
            keys_from=pairs,
        )
        .filter(_meets_threshold(overlap, total_size, threshold / (1 + threshold)))
        .select("a", "b", (overlap / (total_size - overlap)).alias("similarity"))
    )


def _meets_threshold(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return part.cast("long") * min_ratio.denominator >= total * min_ratio.numerator
