"""MinHash compact windows (Peng, Wang and Deng, SIGMOD 2023) and near-duplicate span matching.

For a given hash function, every token span has a MinHash. The Cartesian tree of the hashes groups
spans without enumerating them: all spans that lie within a node's range and contain its centre
have the centre's hash as their MinHash. Such a node is called a compact window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from simledger.llm.arrays import mix64, concat_ranges

# Break ties between equal tokens by hashed position to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_MASK = np.uint64(2**32 - 1)


class Windows(NamedTuple):
    """Cartesian tree nodes. Positions index the flat token array, and ``right`` is exclusive."""

    key: np.ndarray
    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class Match(NamedTuple):
    """A pair of token spans and the Jaccard similarity of their token sets."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def build_compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, n_hashes: int, min_width: int
) -> Windows:
    """Build compact windows of at least ``min_width`` tokens for each text and hash function.

    A window's ``key`` identifies the combination of hash function and MinHash.
    """
    tie_breakers = (
        concat_ranges(0, np.diff(offsets)).astype(np.uint64) * _HASH_MULTIPLIER
        & _LOW_32_MASK
    )
    trees = []
    for multiplier in mix64(np.arange(n_hashes)) | 1:
        hashes = tokens * multiplier
        nodes = _build_cartesian_trees(
            hashes & ~_LOW_32_MASK | tie_breakers, offsets, min_width
        )
        trees.append((mix64(hashes[nodes[2]]), *nodes))
    return Windows(*map(np.concatenate, zip(*trees)))


def _build_cartesian_trees(
    ranks: np.ndarray, offsets: np.ndarray, min_width: int
) -> np.ndarray:
    """Split each text at its minimum rank, level by level, pruning ranges below ``min_width``."""
    ranks = np.append(ranks, _LOW_32_MASK)
    text_idx = np.arange(len(offsets) - 1)
    bounds = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide_enough := bounds[:, 1] - bounds[:, 0] >= min_width).any():
        text_idx = text_idx[is_wide_enough]
        bounds = bounds[is_wide_enough]
        left, right = bounds.T
        min_ranks = np.minimum.reduceat(ranks[: right[-1] + 1], bounds.ravel())[::2]
        centre = offsets[text_idx] + (
            min_ranks * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK
        ).astype(np.int64)
        levels.append(np.stack([text_idx, left, centre, right]))
        text_idx = np.repeat(text_idx, 2)
        bounds = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    return np.concatenate(levels, axis=1)


class DistinctTokenCounter:
    """An index over a token sequence for counting distinct tokens in any span."""

    def __init__(self, tokens: np.ndarray):
        order = tokens.argsort(kind="stable")
        sorted_tokens = tokens[order]
        is_first = np.ones(len(tokens), bool)
        is_first[1:] = sorted_tokens[1:] != sorted_tokens[:-1]
        self.distinct = sorted_tokens[is_first]
        # Each token's index in self.distinct, and the position of its previous occurrence (or -1).
        self.numbers, self._previous = np.full((2, len(tokens)), -1)
        self.numbers[order] = is_first.cumsum() - 1
        self._previous[order[1:]] = np.where(is_first[1:], -1, order[:-1])

    def count(self, start: int, end: int, mask: np.ndarray) -> tuple[int, int]:
        """Return the number of distinct tokens in a span and how many of them ``mask`` selects."""
        is_first = self._previous[start:end] < start
        return int(np.count_nonzero(is_first)), int(
            np.count_nonzero(is_first & mask[start:end])
        )

    def among(self, vocab_ids: np.ndarray) -> np.ndarray:
        """Return a mask over ``distinct`` selecting ``vocab_ids``, plus a trailing slot for -1."""
        mask = np.zeros(len(self.distinct) + 1, bool)
        mask[vocab_ids] = True
        return mask


def find_span_matches(
    query: DistinctTokenCounter,
    source: DistinctTokenCounter,
    min_width: int,
    min_similarity: float,
    covered_until: np.ndarray | None = None,
) -> Iterator[Match]:
    """Yield query spans of at least ``min_width`` tokens with their best match in ``source``.

    Each span starts and ends with a token present in the source. A span below ``min_similarity``
    is split at the largest gap between shared tokens, and both parts are retried. It is still
    yielded if the source contains enough of its tokens and only their order prevents a match.

    Spans with ``end <= covered_until[start]`` are skipped.
    """
    if not len(query.distinct):
        return
    vocab_ids = query.distinct.searchsorted(source.distinct)
    vocab_ids[query.distinct.take(vocab_ids, mode="clip") != source.distinct] = -1
    is_shared = query.among(vocab_ids)[query.numbers]
    vocab_ids = vocab_ids[source.numbers]

    stack = [is_shared.nonzero()[0]]
    while stack:
        if not len(shared_positions := stack.pop()):
            continue
        start = int(shared_positions[0])
        end = int(shared_positions[-1]) + 1
        if end - start < min_width or (
            covered_until is not None and end <= covered_until[start]
        ):
            continue
        n_query, n_shared = query.count(start, end, is_shared)
        if n_shared / n_query >= min_similarity:
            is_source_hit = query.among(query.numbers[start:end])[vocab_ids]
            source_hits = is_source_hit.nonzero()[0]
            window_ends = source_hits.searchsorted(source_hits + (end - start))
            densest_idx = (window_ends - np.arange(len(source_hits))).argmax()
            matches = []
            for low, high in {
                (0, len(source_hits)),
                (densest_idx, window_ends[densest_idx]),
            }:
                source_start = int(source_hits[low])
                source_end = int(source_hits[high - 1]) + 1
                n_source, overlap = source.count(
                    source_start, source_end, is_source_hit
                )
                matches.append(
                    Match(
                        start,
                        end,
                        source_start,
                        source_end,
                        overlap / (n_query + n_source - overlap),
                    )
                )
            yield (
                best_match := max(sorted(matches), key=lambda match: match.similarity)
            )
            if best_match.similarity >= min_similarity:
                continue
        if len(shared_positions) > 1:
            gaps = shared_positions[1:] - shared_positions[:-1]
            max_gap_idx = (gaps == gaps[gaps.argmax()]).nonzero()[0]
            split_idx = max_gap_idx[len(max_gap_idx) // 2] + 1
            stack += shared_positions[:split_idx], shared_positions[split_idx:]
