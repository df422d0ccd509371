"""Vectorized word tokenization and shingling. Only ASCII letters are lowercased."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa

from simledger.llm.arrays import (
    to_binary_array,
    flatten_strings,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases letters and maps each separator to a space."""
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Words are delimited by ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
# Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class Words:
    """A batch of tokenized texts. Text ``i`` has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, byte_offsets = flatten_strings(texts)
        # Prefix each text with a space, and pad the end so that eight-byte reads stay in bounds.
        padded = np.insert(data, byte_offsets[:-1], _SPACE).tobytes() + b" " * 8
        self._data = np.frombuffer(padded.translate(translation_table), np.uint8)
        self._text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        self._in_word = self._data != _SPACE
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        return to_binary_array(
            self._data[self._in_word], counts_to_offsets(self.lengths)
        )

    def byte_span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the UTF-8 byte range of a text's words from ``start`` to ``end`` (exclusive)."""
        first = self.offsets[text_index] + start
        last = self.offsets[text_index] + end - 1
        base = self._text_starts[text_index]
        return int(self._starts[first] - base), int(
            self._starts[last] + self.lengths[last] - base
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self._load(self._starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = mix64(
            self._load(
                self._starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            )
        )
        np.add.at(
            hashes, word_indices, mix64(tail_hashes + chunk_offsets.astype(np.uint64))
        )
        return mix64(hashes)

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes of each word, capped at eight."""
        return mix64(self._load(self._starts, np.minimum(self.lengths, prefix_length)))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every ``size``-word shingle, and each text's shingle offsets.

        A text with at least one but fewer than ``size`` words gets one shingle of all its words.
        """
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        offsets = counts_to_offsets(counts)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < size))
        window_hashes = np.zeros_like(self.hashes)
        short_hashes = np.zeros(len(short_texts), np.uint64)
        for i, factor in enumerate(mix64(np.arange(size)) | 1):
            window_hashes += padded[i : i + len(window_hashes)] * factor
            short_hashes += (
                padded[self.offsets[short_texts] + i]
                * factor
                * (i < self.counts[short_texts])
            )
        shingles = window_hashes[concat_ranges(self.offsets[:-1], counts)]
        shingles[offsets[short_texts]] = short_hashes
        return mix64(shingles), offsets

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        unaligned = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
