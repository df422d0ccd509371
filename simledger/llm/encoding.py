"""Batch text encoding from a ``tokenizers`` definition, with a cache of encoded words."""

import json
import re
from array import array
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from simledger.llm.arrays import (
    to_binary_array,
    flatten_strings,
    counts_to_offsets,
    concat_ranges,
)

MAX_REMEMBERED_PIECES = 1_000_000

_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɿ]*")
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_BYTE_SYMBOLS = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(256)))

# Bit flags. The low two bits hold a byte's known classes; the next two hold the classes of
# preceding bytes that it can be split from.
_LETTER, _VISIBLE = 1, 2


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a letter with a following non-letter, or a visible character
    with following whitespace. Texts are split into pieces at these boundaries, and each distinct
    piece is encoded once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._classes = _build_byte_class_table(json.loads(definition))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = flatten_strings(texts)
        if self._classes is None:
            return self._encode_each(to_binary_array(data, text_offsets))
        piece_offsets = _cuts(data, text_offsets, self._classes)
        cache_indices = self._learn(to_binary_array(data, piece_offsets))
        token_counts = np.diff(self._offsets)[cache_indices]
        ids = self._ids[concat_ranges(self._offsets[cache_indices], token_counts)]
        self._forget_rare_pieces()
        return (
            ids,
            counts_to_offsets(token_counts)[
                np.searchsorted(piece_offsets, text_offsets)
            ],
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, and return the cache index of every input piece."""
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        ids, offsets = self._encode_each(self._pieces[n_cached:])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _forget_rare_pieces(self) -> None:
        """Truncate the cache to its earliest entries, which tend to include the frequent pieces."""
        self._pieces = self._pieces[:MAX_REMEMBERED_PIECES]
        self._offsets = self._offsets[: len(self._pieces) + 1]
        self._ids = self._ids[: self._offsets[-1]]

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            if self._classes and _ONE_WORD.fullmatch(piece.decode()):
                # A single word needs no further splitting, so call the tokenizer's model directly.
                symbols = piece.decode("latin-1").translate(_BYTE_SYMBOLS)
                ids.extend([token.id for token in self._model.tokenize(symbols)])
            else:
                ids.extend(
                    self._tokenizer.encode(piece.decode(), add_special_tokens=False).ids
                )
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _build_byte_class_table(definition: dict) -> bytes | None:
    """Return a byte-to-class translation table, or None if texts cannot be split safely."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
        or definition["model"].get("dropout")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(_ONE_WORD.fullmatch(token["content"]) for token in added_tokens)
    ):
        return None
    added_token_chars = "".join(token["content"] for token in added_tokens)

    def classify(char: str) -> int:
        class_flags = _LETTER * char.isalpha() | _VISIBLE * ("!" <= char <= "~")
        split_flags = _LETTER * (not char.isalpha()) | _VISIBLE * (char in " \t\r\n")
        return (
            class_flags if char in added_token_chars else class_flags | split_flags << 2
        )

    return bytes(map(classify, map(chr, range(128)))) + bytes(128)


def _cuts(data: np.ndarray, text_offsets: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return the byte offsets at which to split the concatenated texts into pieces."""
    flags = np.frombuffer(bytearray(data).translate(class_table), np.uint8)
    # U+00C0 to U+027F are all letters, except for the multiplication and division signs.
    latin_indices = np.flatnonzero((data >= 0xC3) & (data <= 0xC9)) + 1
    flags[
        latin_indices[(data[latin_indices] != 0x97) & (data[latin_indices] != 0xB7)]
    ] = (_LETTER | _VISIBLE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = flags[:-1] & flags[1:] >> 2
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
