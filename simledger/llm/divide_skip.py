"""DivideSkip T-occurrence search over one shard's inverted index (Li, Lu and Lu, ICDE 2008).

Each set is a dictionary with its ``size``, the IDs of the posting ``lists`` that contain it, and
their ``weights``. One posting list represents all shingles found in exactly the same documents.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import accumulate

# Cost of probing relative to merging. Determines how many posting lists are treated as long.
_PROBE_COST = 0.0085

WeightedList = tuple[list[int], int]
# Returns the lowest candidate set ID at or after the given ID, or None if there are no more.
NextWanted = Callable[[int], int | None]


class InvertedIndex:
    def __init__(self, sets: Sequence[dict]):
        self._sizes = [shingle_set["size"] for shingle_set in sets]
        self._postings: dict[int, list[int]] = defaultdict(list)
        for set_id, shingle_set in enumerate(sets):
            for list_id in shingle_set["lists"]:
                self._postings[list_id].append(set_id)

    def search(
        self, query: dict, percent: int, next_candidate: NextWanted
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for candidates with at least ``percent`` Jaccard similarity."""
        min_overlap = -(-percent * query["size"] // 100)
        posting_lists = [
            (self._postings[list_id], weight)
            for list_id, weight in zip(query["lists"], query["weights"])
            if list_id in self._postings
        ]
        if sum(weight for _, weight in posting_lists) < min_overlap:
            return
        long_lists, short_lists = _split_posting_lists(posting_lists, min_overlap)
        long_weight = sum(weight for _, weight in long_lists)
        for set_id, short_overlap in _merge_skip(
            short_lists, min_overlap - long_weight, next_candidate
        ):
            min_pair_overlap = -(
                -percent * (query["size"] + self._sizes[set_id]) // (100 + percent)
            )
            overlap = short_overlap + long_weight
            for postings, weight in reversed(long_lists):
                if overlap < min_pair_overlap:
                    break
                pos = bisect_left(postings, set_id)
                if pos == len(postings) or postings[pos] != set_id:
                    overlap -= weight
            if overlap >= min_pair_overlap:
                yield set_id, overlap


def _split_posting_lists(
    posting_lists: list[WeightedList], min_overlap: int
) -> tuple[list[WeightedList], list[WeightedList]]:
    """Split posting lists into (long, short) so the long ones alone can't reach ``min_overlap``."""
    posting_lists = sorted(posting_lists, key=lambda entry: -len(entry[0]))
    max_long_weight = min(
        min_overlap - 1,
        min_overlap / (_PROBE_COST * math.log2(len(posting_lists[0][0])) + 1),
    )
    n_long = bisect_right(
        list(accumulate(weight for _, weight in posting_lists)), max_long_weight
    )
    return posting_lists[:n_long], posting_lists[n_long:]


def _merge_skip(
    posting_lists: list[WeightedList], threshold: int, next_candidate: NextWanted
) -> Iterator[tuple[int, int]]:
    """Heap-merge posting lists, yielding (set ID, weight) for candidates reaching ``threshold``."""
    heap: list[tuple[int, int]] = []
    to_advance = list(range(len(posting_lists)))
    target_id = 0
    while (target_id := next_candidate(target_id)) is not None:
        while heap and heap[0][0] < target_id:
            to_advance.append(heappop(heap)[1])
        for list_idx in to_advance:
            postings = posting_lists[list_idx][0]
            if (pos := bisect_left(postings, target_id)) < len(postings):
                heappush(heap, (postings[pos], list_idx))
        if not heap:
            return
        min_id, to_advance, weight = heap[0][0], [], 0
        if min_id > target_id:
            # No list contains the target. Skip to the next ID and recheck that it is a candidate.
            target_id = min_id
            continue
        # Pop all lists at min_id, then keep popping while the total weight stays below threshold.
        while heap and (
            heap[0][0] == min_id or weight + posting_lists[heap[0][1]][1] < threshold
        ):
            to_advance.append(heappop(heap)[1])
            weight += posting_lists[to_advance[-1]][1]
        if weight >= threshold:
            yield min_id, weight
            target_id = min_id + 1
        elif heap:
            target_id = heap[0][0]
        else:
            return
