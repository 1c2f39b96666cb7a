"""Tests for tokenization, token counts and packing, using the tokenizer library as a reference."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import token_counts
from matinee.llm.packing import find_best_packing, pack_documents, plan_sequences
from matinee.llm.queries import packed_sequences
from matinee.llm.token_counts import count_tokens
from matinee.llm.tokenizer import ByteBpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, create_df

FRAGMENTS = [
    *" \n\t'sdA1é. \x1c\x85😀",
    "  ",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.none() | texts, max_size=4))
def test_token_ids_match_reference_library(tokenizer, batch):
    assert tokenizer.encode(pa.array(batch, pa.string())).tolist() == list(
        map(library_ids, batch)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_tokens_via_broadcast_and_shuffle_paths(spark, small_data, monkeypatch):
    monkeypatch.setattr("matinee.llm.token_counts.COMMON_PRE_TOKENS", 50)
    sample_texts = read_sample_table(small_data, "documents")["text"].to_pylist()
    stress_texts = [
        generate_text(200_000, 1),
        "z" * 50_000,
        "it's <|endoftext|>\n\n<|endoftext|>",
    ]
    rows = [
        *enumerate([*sample_texts, *EDGE_CASE_TEXTS, *stress_texts]),
        (0, sample_texts[0]),
        (None, "no id"),
        (None, "same"),
    ]
    expected = defaultdict(lambda: np.zeros(2, int))
    for doc_id, text in rows:
        expected[doc_id] += len((text or "").encode()), len(library_ids(text))
    counts_df = count_tokens(documents(spark, rows))
    assert_same_rows(
        counts_df, [(doc_id, *sums.tolist()) for doc_id, sums in expected.items()]
    )


@pytest.mark.parametrize(
    "n_bytes, n_common", [(79, 0), (80, 1), (84, 1), (85, 3), (1000, 4)]
)
def test_broadcasts_most_frequent_pre_tokens_regardless_of_length(
    spark, monkeypatch, n_bytes, n_common
):
    monkeypatch.setattr(token_counts, "COMMON_BYTES", n_bytes)
    rows = [("-" * 80, 900, 2), (" a", 50, 1), (" é", 50, 1), (" rare", 1, 1)]
    vocabulary_df = create_df(
        spark, "pre_token string, n_uses bigint, n_pieces int", rows
    )
    assert token_counts._common_token_counts(vocabulary_df) == {
        row[0]: row[2] for row in rows[:n_common]
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 29), min_size=1, max_size=9))
def test_packing_is_optimal_given_longest_chunk(lengths):
    longest, *others = sorted(lengths, reverse=True)
    sums = {
        longest + sum(subset)
        for n in range(len(lengths))
        for subset in combinations(others, n)
    }
    packing = find_best_packing(Counter(lengths), 30)
    assert packing <= Counter(lengths) and longest in packing
    assert sum(packing.elements()) == max(total for total in sums if total <= 30)


def test_packing_plan_stays_small_for_trillions_of_chunks():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 255).tolist(), 1)
    )
    runs, n_sequences = plan_sequences(counts, 256, 0)
    assert len(runs) < 2000 and sum(run.n_pieces for run in runs) == sum(
        counts.values()
    )
    assert n_sequences == -(-sum(length * n for length, n in counts.items()) // 256)


def test_packed_chunks_reconstruct_all_documents(spark):
    varied_texts = [generate_text(n, n) for n in range(1, 120)]
    duplicate_texts = [generate_text(11, 0)] * 100
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *varied_texts,
                *duplicate_texts,
                generate_text(50_000, 3),
            ]
        ),
        (None, "no id"),
    ]
    rows.append(rows[9])
    chunks = pack_documents(
        documents(spark, rows), capacity=64, max_padding=1
    ).collect()

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (len(ids), chunk.offset) == (
            chunk.length,
            sequence_lengths[chunk.sequence_id],
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    encoded = [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert (
        max(sequence_lengths.values()) == 64
        and sorted(sequence_lengths.values())[1] >= 63
    )


def test_sample_packs_with_little_padding_and_few_extra_splits(spark, medium_data):
    chunks = packed_sequences(spark, medium_data).toPandas()
    min_chunks = -(-chunks.groupby("doc_id").doc_tokens.first() // 1024)
    assert chunks.length.sum() / (1024 * chunks.sequence_id.nunique()) > 0.998
    assert len(chunks) < 1.1 * min_chunks.sum()


@pytest.mark.parametrize("operator", [count_tokens, pack_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
