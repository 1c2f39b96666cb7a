"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training text, using a
suffix automaton with one transition per byte. The predicted language is the one with the fewest
phrases, after normalising for the size of its training text.
"""

import math
from array import array
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.corpus import normalize_letters
from matinee.llm.tasks import limit_arrow_batches, share, iter_text_slices

UNDETERMINED = "und"
PASSAGE_CHARS = 256
BLOCK_BYTES = 256
BITS_PER_BYTE = 8

PADDING, UNSEEN = 0, 1


class PhraseParser:
    """A suffix automaton over one language's text, stored as a sparse transition list.

    Transition `s` starts a new phrase with symbol `s`; per-state transitions begin at index
    `width`. States with the same outgoing symbols share a row of `nth`, which maps a symbol to its
    offset within their transitions. `next_first` and `next_row` describe each transition's target
    state.
    """

    def __init__(self, text: bytes):
        alphabet = sorted(set(text))
        self.bits_per_phrase = math.log2(len(text) + 1)
        self.symbols = np.full(256, UNSEEN, np.uint8)
        self.symbols[0] = PADDING
        self.symbols[alphabet] = UNSEEN + 1 + np.arange(len(alphabet))
        self.width = UNSEEN + 1 + len(alphabet)

        # Append a sentinel state with no transitions to represent "no active phrase".
        edges = [*build_suffix_automaton(self.symbols[list(text)].tolist()), {}]
        targets = array(
            "i", (edges[0].get(symbol, len(edges) - 1) for symbol in range(self.width))
        )
        targets[PADDING] = 0
        starts, state_rows = np.empty((2, len(edges)), np.int32)
        rows: dict[bytes, int] = {}
        for state, outgoing in enumerate(edges):
            symbol_key = bytes(sorted(outgoing))
            starts[state], state_rows[state] = len(targets), rows.setdefault(
                symbol_key, len(rows)
            )
            targets.extend(map(outgoing.get, symbol_key))
        self.next_first, self.next_row = (
            starts[targets],
            self.width * state_rows[targets],
        )

        # A missing transition yields a negative index, so the max in `parse` starts a new phrase.
        offsets = np.full((len(rows), self.width), -len(targets) - 1, np.int32)
        for symbol_key, row in rows.items():
            offsets[row, list(symbol_key)] = np.arange(len(symbol_key))
        self.nth = offsets.ravel()

    def parse(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the phrases and unseen bytes in each column of a zero-padded byte matrix."""
        symbols = self.symbols.take(blocks)
        edge = np.full(blocks.shape[1], UNSEEN, np.int32)
        n_phrases = np.zeros_like(edge)
        for row in symbols:
            next_edge = self.next_first.take(edge) + self.nth.take(
                self.next_row.take(edge) + row
            )
            edge = np.maximum(next_edge, row)
            n_phrases += (next_edge < 0) & (row != PADDING)
        return n_phrases, (symbols == UNSEEN).sum(axis=0)

    def bits(self, blocks: np.ndarray) -> np.ndarray:
        """Return each block's encoding cost in bits: phrase pointers plus literal unseen bytes."""
        n_phrases, n_unseen = self.parse(blocks)
        return n_phrases * self.bits_per_phrase + n_unseen * BITS_PER_BYTE


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding each language's training text, sorted by language."""

    texts: dict[str, str]

    @cached_property
    def parsers(self) -> list[PhraseParser]:
        """Build the parsers lazily where needed, as they are about 30x the size of their texts."""
        return [PhraseParser(text.encode()) for text in self.texts.values()]

    def guess(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Predict a `(lang, score)` struct for each text, without truncating it.

        The score is the language's probability relative to the other languages and a raw-byte
        baseline, so it is near 0 for an unseen script. Ties go to the first language. Returns `und`
        and 0 if the text is null or has no letters, or if the model is empty.
        """
        limit_arrow_batches(spark)
        model_bc = share(spark, self)

        @F.arrow_udf("lang string, score double")
        def guess_language(texts: pa.Array) -> pa.Array:
            batches = (texts[rows].to_pylist() for rows in iter_text_slices(texts))
            return pa.concat_arrays(
                [model_bc.value.identify(batch) for batch in batches]
            )

        return guess_language(
            F.when(has_letter(text), _normalize_and_pad(text)).otherwise("")
        )

    def identify(self, normalized_texts: list[str]) -> pa.StructArray:
        """Classify a batch of texts, starting a new phrase at each block of `BLOCK_BYTES`."""
        encoded = [normalized.encode() for normalized in normalized_texts]
        n_bytes = np.array([len(text) for text in encoded])
        padded = b"".join(text + bytes(-len(text) % BLOCK_BYTES) for text in encoded)
        blocks = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        text_indices = np.repeat(np.arange(len(encoded)), -(-n_bytes // BLOCK_BYTES))

        bits = np.full((1 + len(self.parsers), len(encoded)), np.inf)
        for row, parser in enumerate(self.parsers, 1):
            bits[row] = np.bincount(text_indices, parser.bits(blocks), len(encoded))
        bits[:, n_bytes == 0] = np.inf
        log_evidence = np.logaddexp2.reduce([*-bits, -BITS_PER_BYTE * n_bytes])
        langs = pa.array([UNDETERMINED, *self.texts]).take(bits.argmin(axis=0))
        scores = np.exp2(-bits.min(axis=0) - log_evidence)
        return pa.StructArray.from_arrays([langs, pa.array(scores)], ["lang", "score"])


def fit_languages(
    labelled: DataFrame, passages_per_language: int = 256
) -> LanguageModel:
    """Fit a model on `(text, lang)` rows, ignoring those with no language label or no letters.

    Texts are split into passages of `PASSAGE_CHARS`, and at most `passages_per_language` are
    sampled per language by content hash. Duplicate rows, row order and other columns therefore do
    not affect the model. Each task holds about 2 MB per language.
    """
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passage_hash = F.xxhash64("passage")
    sampled = (
        labelled.filter(F.col("lang").isNotNull())
        .select("lang", F.explode(passages).alias("passage"))
        .filter(has_letter("passage"))
        .groupBy("lang", F.pmod(passage_hash, F.lit(passages_per_language)))
        .agg(F.min_by("passage", passage_hash).alias("passage"))
    )
    texts = defaultdict(str)
    for lang, normalized in sorted(
        sampled.select("lang", _normalize_and_pad("passage")).collect()
    ):
        texts[lang] += normalized
    return LanguageModel(dict(texts))


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Filter to rows whose text scores at least `min_score` for a language in the model.

    Texts without letters are always dropped. If the model is empty, all other rows are kept.
    """
    if not model.texts:
        return docs.filter(has_letter("text"))
    return docs.filter(
        has_letter("text") & (model.guess(docs.sparkSession).score >= min_score)
    )


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script, or null for a null text."""
    return F.rlike(text, F.lit(r"\p{L}"))


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return per-state transitions. Paths from state 0 are exactly the substrings of `symbols`."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(edges[target]), suffix_links[target], max_lengths[state] + 1
        )
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = suffix_links[state]
    return edges


def _normalize_and_pad(text: Column | str) -> Column:
    return normalize_letters(F.concat(F.lit(" "), text, F.lit(" ")))
