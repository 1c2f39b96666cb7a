"""Tests for Python worker memory usage during a step and memory retained between steps."""

import random
import re
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm.language import PhraseParser
from matinee.llm.tasks import iter_text_slices
from matinee.llm.tokenizer import ByteBpe
from tests.llm.support import EDGE_CASE_TEXTS, library_ids, generate_text

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def measure_retained_bytes(func):
    tracemalloc.start()
    try:
        result = func()
        return tracemalloc.get_traced_memory()[0], result
    finally:
        tracemalloc.stop()


def resident_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def print_mb_left_by_a_step():
    """Print RSS growth after freeing 100 MB between live buffers, where `malloc` keeps it resident."""
    texts = pa.array(["text"])
    list(iter_text_slices(texts))
    baseline_mb = resident_mb()
    for _ in iter_text_slices(texts):
        buffers = [np.ones(1 << 16, np.uint8) for _ in range(1600)]
        buffers = buffers[::-100]
    print(resident_mb() - baseline_mb)


@pytest.mark.parametrize(
    "letters", [LETTERS, "".join(map(chr, range(0xAC00, 0xB400)))], ids=len
)
def test_parser_memory_is_bounded_regardless_of_alphabet(letters):
    text = "".join(random.Random(0).choices(letters, k=20_000)).encode()
    n_bytes, parser = measure_retained_bytes(lambda: PhraseParser(text))
    assert n_bytes < 60 * len(text)
    assert parser.parse(np.frombuffer(text[100:356], np.uint8).reshape(-1, 1)) == (1, 0)


def test_pre_token_cache_has_low_memory_overhead(monkeypatch):
    monkeypatch.setattr("matinee.llm.tokenizer.REMEMBERED_PRE_TOKENS", 30_000)
    tokenizer = ByteBpe()
    texts = pa.array([f" {number}" for number in range(50_000)])
    tokenizer.pre_tokens(texts)
    n_bytes, n_encoded = measure_retained_bytes(lambda: len(tokenizer.encode(texts)))
    assert n_encoded == len(texts) and n_bytes < 60 * 30_000


def test_pre_token_cache_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr("matinee.llm.tokenizer.REMEMBERED_PRE_TOKENS", 5)
    tokenizer = ByteBpe()
    texts = ["z" * 100, generate_text(500, 1), *EDGE_CASE_TEXTS]
    for _ in range(2):
        assert tokenizer.encode(pa.array(texts)).tolist() == list(
            map(library_ids, texts)
        )


def test_step_releases_freed_memory_to_os():
    script = f"import {__name__}; {__name__}.print_mb_left_by_a_step()"
    root = Path(__file__).parents[2]
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=root, timeout=120
            )
        )
        < 20
    )
