"""A suffix array over integer symbols with vectorized multi-pattern search."""

import numpy as np

from simledger.llm.arrays import run_offsets

# Terminates a suffix. It sorts before all other symbols and never matches.
SENTINEL = 0

_SYMBOLS_PER_STEP = 2**20


class SuffixArray:
    """The sorted suffixes of ``text``, which must end with ``SENTINEL``.

    Patterns are given as slices of one array: ``symbols[start : start + length]``.
    """

    def __init__(self, text: np.ndarray):
        self.text = text
        self.suffixes = _sort_suffixes(text)

    def longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one text position of each pattern's longest matching prefix."""
        insertion_points = self._bisect(symbols, starts, lengths, after_matches=False)
        before, after = (
            self.suffixes.take(insertion_points + step, mode="clip") for step in (-1, 0)
        )
        left_lcp, right_lcp = (
            self._common(symbols, starts, lengths, pos) for pos in (before, after)
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, before, after
        )

    def occurrences(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``suffixes`` that start with each pattern."""
        return (
            self._bisect(symbols, starts, lengths, after_matches=False),
            self._bisect(symbols, starts, lengths, after_matches=True),
        )

    def _bisect(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_matches: bool,
    ) -> np.ndarray:
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            positions = self.suffixes[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self._common(symbols, start, length, positions)
            is_less = self.text[positions + lcp] < symbols.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, after_matches, is_less)
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
        return low

    def _common(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return each pattern's longest common prefix (LCP) length with the text at ``positions``.

        Symbols are compared in blocks of increasing size.
        """
        lcp = np.zeros_like(starts)
        active = np.arange(len(starts))
        stride = 2
        while len(active):
            offsets = lcp[active, None] + np.arange(stride)
            is_equal = self.text.take(
                positions[active, None] + offsets, mode="clip"
            ) == symbols.take(starts[active, None] + offsets, mode="clip")
            is_equal &= offsets < lengths[active, None]
            all_equal = is_equal.all(axis=1)
            lcp[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
            active = active[all_equal]
            stride = min(4 * stride, 1 + _SYMBOLS_PER_STEP // (len(active) + 1))
        return lcp


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(text)
    suffixes = np.arange(size)
    slots = np.arange(size)
    ranks = np.empty(size, np.int64)
    keys = np.where(text == SENTINEL, suffixes - size, text)
    prefix_length = 1
    while len(slots):
        order = np.argsort(keys)
        suffixes[slots] = tied = suffixes[slots][order]
        run_bounds = run_offsets(keys[order])
        run_lengths = np.diff(run_bounds)
        ranks[tied] = np.repeat(slots[run_bounds[:-1]], run_lengths)
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffixes
