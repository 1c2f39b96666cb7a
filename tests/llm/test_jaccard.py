"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from matinee.llm import jaccard
from matinee.llm.jaccard import jaccard_groups, jaccard_links
from matinee.llm.shingles import prefix_signatures
from matinee.llm.statements import NEAR_COPY_GROUPS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    read_sample_table,
)
from tests.support import assert_same_rows, run_sql


def apply_random_edits(words, n_edits, seed, new_words):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(new_words)}"
    return " ".join(words)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_similar_sets_share_signature_within_size_bounds(threshold):
    rng, n_similar = random.Random(0), 0
    for size in [*range(1, 70), 127, 128, 140, 300] * 4:
        frequencies = rng.choice([(2, 50, 5000), (50,), (5000,)])
        ranked = sorted(
            (rng.choice(frequencies), rng.getrandbits(63)) for _ in range(size)
        )
        keep_probability = (1 + threshold) / 2
        sets = [
            [entry for entry in ranked if rng.random() < keep_probability] or ranked
            for _ in range(4)
        ]
        for x, y in itertools.combinations(sets, 2):
            if len({*x} & {*y}) >= threshold * len({*x, *y}):
                n_similar += 1
                x_signatures, y_signatures = (
                    prefix_signatures(
                        len(entries), *list(zip(*entries, strict=True))[::-1], threshold
                    )
                    for entries in (x, y)
                )
                assert any(
                    x_signatures[s] >= len(y) and y_signatures[s] >= len(x)
                    for s in x_signatures.keys() & y_signatures
                )
    assert n_similar > 500


def test_frequent_shingles_use_bounded_number_of_composite_signatures():
    shingles = [random.Random(i).getrandbits(63) for i in range(10_000)]
    rare = prefix_signatures(10_000, shingles, [2] * 10_000, Fraction(17, 20))
    frequent = prefix_signatures(10_000, shingles, [10**6] * 10_000, Fraction(17, 20))
    assert list(rare) == shingles[:1501]
    assert not frequent.keys() & shingles and len(frequent) < 10 * len(rare)


def test_groups_match_brute_force(spark, small_data, no_broadcast, monkeypatch):
    monkeypatch.setattr("matinee.llm.shingles.FREQUENCY_LIMITS", (4, 30))
    monkeypatch.setattr("matinee.llm.sieve.SLOTS", 2)
    base_words = generate_words(90, 1)
    chain_words = generate_words(300, 2)
    long_doc_words = generate_words(30_000, 3)
    texts = [
        *read_sample_table(small_data, "documents")["text"].to_pylist(),
        *(
            apply_random_edits(base_words, seed % 4, seed, new_words=2)
            for seed in range(150)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 240, 4)),
        *(" ".join(generate_words(n, 4)) for n in (23, 20)),
        *(" ".join(generate_words(n, 5)) for n in (22, 19)),
        *(
            apply_random_edits(long_doc_words, 200, seed, new_words=999)
            for seed in range(2)
        ),
        *[*EDGE_CASE_TEXTS, "Two\tWORDS ", "two words", "É a", "é a"] * 2,
        *["a a a", "a a a a", "a a a a a"] * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    table = pa.table(list(zip(*rows, strict=True)), names=["doc_id", "text"])
    result = jaccard_groups(
        documents(spark, [*rows, *rows[:40], (None, "no id")]), 4, 0.85
    )
    assert_same_rows(result, run_sql(small_data, NEAR_COPY_GROUPS, documents=table))


def test_links_match_brute_force_when_buckets_are_split(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr("matinee.llm.shingles.FREQUENCY_LIMITS", (4, 30))
    monkeypatch.setattr(jaccard, "COMPONENTS_PER_LANE", 3)
    base_words = generate_words(150, 1)
    long_doc_words = generate_words(20_000, 3)
    texts = [
        *(
            apply_random_edits(base_words, seed % 4, seed, new_words=2)
            for seed in range(60)
        ),
        *(" ".join(generate_words(n, 4)) for n in (24, 20, 19)),
        *(
            apply_random_edits(long_doc_words, 100, seed, new_words=999)
            for seed in range(2)
        ),
        *[*EDGE_CASE_TEXTS, "Two\tWORDS ", "two words"] * 2,
    ]
    rows = list(enumerate(texts))
    canonical_ids = {}
    expected = []
    for doc_id, text in rows:
        if words := (text or "").encode().lower().split():
            shingles = frozenset(
                tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
            )
            if canonical_ids.setdefault(shingles, doc_id) != doc_id:
                expected.append((doc_id, canonical_ids[shingles], 1.0))
    for x, y in itertools.combinations(canonical_ids, 2):
        if 5 * len(x & y) >= 4 * len(x | y):
            expected.append(
                (canonical_ids[y], canonical_ids[x], len(x & y) / len(x | y))
            )
    assert (61, 60, 0.8) in expected and len(expected) > 100
    assert_same_rows(
        jaccard_links(documents(spark, [*rows, *rows[:9], (None, "x")])), expected
    )


def test_empty_input_returns_no_links(spark):
    assert jaccard_links(documents(spark, [])).isEmpty()


def test_large_group_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.select("doc_id", "other.doc_id").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    base_words = generate_words(150, 1)
    rows = [
        (seed, apply_random_edits(base_words, 1, seed, new_words=10**9))
        for seed in range(2000)
    ]
    groups = jaccard_groups(documents(spark, [*rows, (2000, generate_text(150, 2))]))
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 2000), (2000, 1)])
    assert sum(pair_counts) < 10 * len(rows)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_groups(documents(spark, []), threshold=0)
