"""A byte-level BPE tokenizer that deduplicates and caches pre-tokens to avoid re-encoding them."""

import codecs
import json
import os
import re
import struct
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Token, Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
REMEMBERED_PRE_TOKENS = 650_000
MAX_CACHED_LENGTH = 32

UNSEEN, LETTER, DIGIT, SYMBOL, BLANK = range(5)

# Byte-to-character vocabulary mapping: visible bytes map to themselves, the rest to U+0100 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class TokenIdCache:
    """Cache that interleaves pre-tokens and packed ids in one buffer, a third the size of a dict.

    Entries are never evicted, which works because frequent pre-tokens tend to appear early.
    Lookups compare the full key, so a pre-token is re-encoded on a hash collision.
    """

    def __init__(self):
        # Empty slots point to a sentinel first entry: the empty pre-token, which has no ids.
        self._slots = np.zeros(3 * REMEMBERED_PRE_TOKENS, np.int32)
        self._data = bytearray()
        self._offsets = array("i", [0, 0, 0])
        self._room = REMEMBERED_PRE_TOKENS

    def packed_ids(
        self, pre_tokens: pa.Array, encode: Callable[[bytes], bytes]
    ) -> pa.BinaryArray:
        """Return the packed token ids of each pre-token, calling `encode` on cache misses."""
        pre_tokens = pre_tokens.cast("binary")
        keys = pre_tokens.to_numpy(False)
        slots = np.fromiter(map(hash, keys), np.int64, len(keys)) % len(self._slots)
        cached_keys, cached_ids = self._entries(self._slots[slots])
        is_miss = pc.not_equal(cached_keys, pre_tokens).to_numpy(False)
        encoded = list(map(encode, keys[is_miss]))
        for slot, key, ids in zip(
            slots[is_miss].tolist(), keys[is_miss], encoded, strict=True
        ):
            if self._room and len(key) <= MAX_CACHED_LENGTH and not self._slots[slot]:
                self._slots[slot] = len(self._offsets) - 1
                self._data += key + ids
                self._offsets.extend((len(self._data) - len(ids), len(self._data)))
                self._room -= 1
        return pc.replace_with_mask(cached_ids, is_miss, pa.array(encoded, "binary"))

    def _entries(self, indices: np.ndarray) -> tuple[pa.BinaryArray, pa.BinaryArray]:
        """Return copies of the keys and ids, as the buffers cannot grow while Arrow holds views."""
        buffers = [None, *map(pa.py_buffer, (self._offsets, self._data))]
        entries = pa.Array.from_buffers(pa.binary(), len(self._offsets) - 1, buffers)
        return entries.take(indices), entries.take(indices + 1)


class ByteBpe:
    """Tokenizer loaded from a `tokenizers` JSON file, by default `DEFAULT_FILE` in `TOKENIZER_DIR`.

    Only the driver reads the file. Token ids match the library's exactly, with no special tokens
    inserted, truncation or padding. Special token strings in the text map to their special ids.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE with the usual pre-tokenizer."
            )
        added_tokens = (token["content"] for token in config["added_tokens"])
        self.special_strings = sorted(added_tokens, key=len, reverse=True)
        self._special_bytes = set(map(str.encode, self.special_strings))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        pre_tokens = self.pre_tokens(texts)
        encoded = pre_tokens.values.dictionary_encode()
        packed = self._remembered.packed_ids(encoded.dictionary, self._encode_new).take(
            encoded.indices
        )
        offsets = (
            np.append(0, np.cumsum(pc.binary_length(packed).to_numpy()))
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(packed.buffers()[2] or b"", ID_TYPE, count=offsets[-1])
        return pa.ListArray.from_arrays(offsets[pre_tokens.offsets.to_numpy()], ids)

    def count_pieces(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        return pc.list_value_length(self.encode(texts))

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into spans that BPE merges never cross; null yields an empty list.

        These match the library's pre-tokens, except that an apostrophe stays attached to all the
        letters that follow it. The library splits out the contraction when encoding such a span.
        """
        strings = texts.fill_null("").to_pylist()
        bounds = np.cumsum([0, *map(len, strings)])
        special_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(bounds[:-1], strings, strict=True)
            for match in self._special_pattern.finditer(text)
        ]
        joined = "".join(strings)
        starts = self._cuts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), bounds, special_spans
        )

        data = joined.encode()
        is_char_start = np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10
        offsets = np.flatnonzero(is_char_start)[starts].astype(np.int32)
        values = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, bounds), values)

    def _cuts(
        self, codepoints: np.ndarray, bounds: np.ndarray, special_spans: list
    ) -> np.ndarray:
        kinds = self._kinds_of(codepoints)
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[bounds] = True
        is_boundary[np.array(special_spans, int)] = True

        # Split off the last whitespace character before a word; a space attaches to that word.
        before, after = kinds[:-1], kinds[1:]
        is_last_whitespace = (before == BLANK) & (after != BLANK) & ~is_boundary[1:-1]
        is_prefix = (codepoints[:-1] == ord(" ")) | (
            (codepoints[:-1] == ord("'")) & (after == LETTER)
        )
        is_boundary[1:-1] |= (before != after) & ~is_prefix
        is_boundary[:-2] |= is_last_whitespace
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _kinds_of(self, codepoints: np.ndarray) -> np.ndarray:
        kinds = self._known_kinds.take(codepoints)
        if kinds.all():
            return kinds
        for codepoint in np.unique(codepoints[kinds == UNSEEN]):
            self._known_kinds[codepoint] = self._kind_of(chr(codepoint))
        return self._known_kinds.take(codepoints)

    def _kind_of(self, character: str) -> int:
        """Classify a character using the library, as its Unicode version may not match Python's."""
        for kind, example in ((LETTER, "a"), (DIGIT, "1"), (SYMBOL, "!")):
            if (
                len(self._library.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return kind
        return BLANK

    def _encode_new(self, pre_token: bytes) -> bytes:
        if ord("'") in pre_token or pre_token in self._special_bytes:
            ids = self._library.encode(pre_token.decode(), add_special_tokens=False).ids
        else:
            byte_chars, _ = codecs.charmap_decode(pre_token, "strict", _BYTE_CHARACTERS)
            ids = [token.id for token in self._merge(byte_chars)]
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _remembered(self) -> TokenIdCache:
        return TokenIdCache()

    @cached_property
    def _merge(self) -> Callable[[str], list[Token]]:
        return self._library.model.tokenize

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, UNSEEN, np.uint8)

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.special_strings)) or "(?!)")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )
