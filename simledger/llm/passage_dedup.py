"""Remove passages that are exact or near duplicates of text in a document with a lower id.

Tokens are word shingles. Every span of the minimum passage length has one min-hash per hash
function, and compact windows encode them all in a few records per passage length.

1. Join each window to the first window in the corpus with the same hash function and min-hash.
   A passage that occurs in a million documents therefore yields only a million pairs.
2. Treat the joined windows as intervals of start positions. Where enough of them overlap, their
   documents are candidate sources for that part of the text.
3. Verify each candidate by the exact Jaccard similarity of the two texts' shingles.
4. The first document with a min-hash may contain only part of the passage, so ``passage_sources``
   searches all other documents for the candidate spans that are not fully removed yet, and
   verifies the sources it finds.

Only verified passages are removed. Min-hashing can miss an edited passage, mainly a short one near
the similarity threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.llm import arrays
from simledger.llm.compact_windows import (
    DistinctTokenCounter,
    build_compact_windows,
    find_span_matches,
)
from simledger.llm.documents import DOCUMENT_KEY, select_texts_with_id, select_with_key
from simledger.llm.exchange import KeyExchange, ChunkState
from simledger.llm.passage_sources import (
    BEYOND,
    LEFT,
    REMOVED,
    SETTLED,
    find_additional_passages,
)
from simledger.llm.passages import PASSAGE_SCHEMA, PassageRule, drop_nested_passages
from simledger.llm.tasks import map_texts
from simledger.llm.words import WHITESPACE_TABLE, Words
from simledger.primitives.lookup import lookup_join
from simledger.sources.scratch import materialize, shuffle_cleanup

# Align excerpt boundaries to multiples of this many words so that candidates can share excerpts.
_EXCERPT_STEP = 32

_CHECKED_SCHEMA = f"""doc_id long, text_hash long, passages array<{PASSAGE_SCHEMA}>,
    spans array<struct<start:int, text:binary, states:binary>>"""


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove duplicate passages, keeping the copy in the document with the lowest id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``passages`` and the remaining
    ``text`` for each row. A passage has zero-based ``start`` and ``end`` word offsets, the
    corresponding offsets in its source, and their similarity.

    Duplicates within a document are kept. Words are split on ASCII whitespace, with A to Z
    lowercased. Null, blank and short texts are returned unchanged. Rows with a null id are dropped,
    and rows with the same id never count as each other's source.
    """
    texts = select_texts_with_id(documents)
    with shuffle_cleanup(texts.sparkSession):
        checked = _check_first_occurrences(texts, rule)
        additional = find_additional_passages(
            checked.select(*DOCUMENT_KEY, F.inline("spans")), rule
        )
        all_passages = checked.select(
            *DOCUMENT_KEY, F.explode("passages").alias("passage")
        ).union(additional)
        passages = materialize(
            all_passages.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set("passage").alias("passages")
            )
        )
    return map_texts(
        select_with_key(texts, "text").join(passages, DOCUMENT_KEY, "left"),
        _remove_passages,
        f"doc_id long, n_words long, n_removed long, passages array<{PASSAGE_SCHEMA}>, text string",
    )


def _check_first_occurrences(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Verify texts against the first occurrences of their min-hashes.

    Returns the shared ``spans`` and verified ``passages`` of each text that has shared spans.
    """
    spans = materialize(_WindowExchange(rule).run(texts))
    shared_spans = spans.filter("source_id is null").groupBy("doc_id")
    shared_spans = shared_spans.agg(
        F.collect_set(F.struct("start", "end")).alias("shared")
    )
    rows = _attach_candidate_excerpts(
        texts, spans.filter("source_id is not null")
    ).join(shared_spans, "doc_id")
    rows = select_with_key(rows, "text", "candidates", "shared")
    return materialize(
        map_texts(rows, partial(_check_candidates, rule=rule), _CHECKED_SCHEMA)
    )


def _attach_candidate_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add a ``candidates`` column with each text's candidates and their source excerpts."""
    source_spans = candidates.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set(F.struct("source_start", "source_end")).alias("spans")
    )
    excerpts = map_texts(
        texts.join(source_spans, "doc_id"),
        _extract_excerpts,
        "source_id long, source_start int, source_end int, excerpt binary",
    )
    candidate_struct = F.struct("start", "end", "source_id", "source_start", "excerpt")
    candidates_by_doc = (
        lookup_join(candidates, excerpts, ["source_id", "source_start", "source_end"])
        .groupBy("doc_id")
        .agg(F.collect_set(candidate_struct).alias("candidates"))
    )
    return texts.join(candidates_by_doc, "doc_id", "left")


class _WindowExchange(KeyExchange):
    """Generate candidates: word spans, each paired with the source span to compare it with.

    Rows with a null source are spans whose min-hashes recur anywhere, including in higher ids.
    """

    # A window covers the minimum-length spans starting ``back`` to ``near`` tokens before its centre.
    _window = [
        ("key", "u8"),
        ("doc", "i8"),
        ("centre", "i4"),
        ("back", "u2"),
        ("near", "u2"),
    ]
    question = np.dtype([*_window, ("has_followers", "?")])
    reply = np.dtype([*_window, ("source", "i8"), ("source_centre", "i4")])
    result = "doc_id long, start int, end int, source_id long, source_start int, source_end int"

    def __init__(self, rule: PassageRule):
        self.rule = rule
        self.questions_per_byte = rule.n_hashes * 2 / (rule.width + 1) / 6

    def ask(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, ChunkState]:
        """Emit a request for the chunk's first window per key; keep the rest in the chunk state."""
        width = self.rule.width
        tokens, offsets = Words(chunk["text"], WHITESPACE_TABLE).shingles(
            self.rule.shingle_words
        )
        raw_windows = build_compact_windows(tokens, offsets, self.rule.n_hashes, width)
        windows = arrays.records(
            self.question,
            key=raw_windows.key,
            doc=chunk["doc_id"].to_numpy()[raw_windows.text],
            centre=raw_windows.centre - offsets[raw_windows.text],
            back=np.minimum(raw_windows.centre - raw_windows.left, width - 1),
            near=np.maximum(raw_windows.centre + width - raw_windows.right, 0),
            has_followers=np.zeros(len(raw_windows.key), bool),
        ).take(np.lexsort((raw_windows.centre, raw_windows.key)))
        key_offsets = arrays.run_offsets(windows["key"])
        requests = windows.take(key_offsets[:-1])
        requests["has_followers"] = np.diff(key_offsets) > 1
        return requests, {"followers": np.delete(windows, key_offsets[:-1])}

    def answer(
        self, requests: np.ndarray, chunk: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        key_counts = np.diff(arrays.run_offsets(requests["key"]))
        shared_idx = np.flatnonzero(
            np.repeat(key_counts > 1, key_counts) | requests["has_followers"]
        )
        shared_idx = shared_idx[
            np.lexsort(
                [requests[name][shared_idx] for name in ("centre", "doc", "key")]
            )
        ]
        windows = requests.take(shared_idx)
        chunk = chunk[shared_idx]
        key_offsets = arrays.run_offsets(windows["key"])
        first_windows = windows.take(np.repeat(key_offsets[:-1], np.diff(key_offsets)))
        return (
            self._joined(windows, first_windows["doc"], first_windows["centre"]),
            chunk,
        )

    def conclude(self, chunk_state: ChunkState, replies: np.ndarray) -> dict:
        followers = chunk_state["followers"]
        replies = replies.take(np.argsort(replies["key"]))
        matched_replies = replies.take(
            np.searchsorted(replies["key"], followers["key"])
        )
        follower_replies = self._joined(
            followers, matched_replies["source"], matched_replies["source_centre"]
        )
        windows = np.concatenate([replies, follower_replies])
        candidates = self._candidates(
            self._well_supported(windows[windows["source"] < windows["doc"]])
        )
        shared_spans = self._spans(self._well_supported(windows))
        nulls = [None] * len(shared_spans["doc_id"])
        return {
            name: [*column, *shared_spans.get(name, nulls)]
            for name, column in candidates.items()
        }

    def _joined(
        self, windows: np.ndarray, source: np.ndarray, source_centre: np.ndarray
    ) -> np.ndarray:
        window_fields = {name: windows[name] for name, _ in self._window}
        return arrays.records(
            self.reply, **window_fields, source=source, source_centre=source_centre
        )

    def _well_supported(self, windows: np.ndarray) -> np.ndarray:
        """Keep the windows that cover a span matched by at least ``min_shared_hashes`` functions.

        This is a sweep-line interval join. Windows of the same hash function never overlap, so the
        overlap depth counts distinct hash functions.
        """
        positions = (np.unique(windows["doc"], return_inverse=True)[1] << 32) + windows[
            "centre"
        ]
        endpoints, endpoint_idx = np.unique(
            [positions - windows["back"], positions - windows["near"] + 1],
            return_inverse=True,
        )
        start_idx, end_idx = endpoint_idx.reshape(2, -1)
        n_starts, n_ends = (
            np.bincount(idx, minlength=len(endpoints)) for idx in (start_idx, end_idx)
        )
        n_supported_before = arrays.counts_to_offsets(
            np.cumsum(n_starts - n_ends) >= self.rule.min_shared_hashes
        )
        return windows[n_supported_before[end_idx] > n_supported_before[start_idx]]

    def _spans(self, windows: np.ndarray) -> dict:
        """Merge each document's overlapping or adjacent windows into spans."""
        doc_bases = np.unique(windows["doc"], return_inverse=True)[1] << 32
        starts = windows["centre"].astype(np.int64) - windows["back"]
        ends = (
            windows["centre"].astype(np.int64) - windows["near"] + self.rule.min_words
        )
        order = np.argsort(doc_bases + starts)
        span_offsets = arrays.merged_span_offsets(
            (doc_bases + starts)[order], (doc_bases + ends)[order]
        )[:-1]
        return {
            "doc_id": windows["doc"][order[span_offsets]],
            "start": starts[order[span_offsets]],
            "end": np.maximum.reduceat(ends[order], span_offsets),
        }

    def _candidates(self, windows: np.ndarray) -> dict:
        """Merge overlapping or adjacent windows that match the same region of the same source."""
        shifts = windows["source_centre"].astype(np.int64) - windows["centre"]
        order = np.lexsort((shifts, windows["source"], windows["doc"]))
        windows = windows.take(order)
        shifts = shifts[order]
        shift_groups = np.cumsum(np.diff(shifts, prepend=shifts[:1]) > self.rule.width)
        group_bases = (
            arrays.offsets_to_segment_ids(
                arrays.run_offsets(windows["doc"], windows["source"], shift_groups)
            )
            << 32
        )
        starts = windows["centre"].astype(np.int64) - windows["back"]
        ends = (
            windows["centre"].astype(np.int64) - windows["near"] + self.rule.min_words
        )

        order = np.argsort(group_bases + starts)
        starts = starts[order]
        ends = ends[order]
        shifts = shifts[order]
        span_offsets = arrays.merged_span_offsets(
            group_bases + starts, group_bases + ends
        )[:-1]
        source_starts = np.maximum(
            np.minimum.reduceat(starts + shifts, span_offsets), 0
        )
        source_ends = np.maximum.reduceat(ends + shifts, span_offsets)
        return {
            "doc_id": windows["doc"][span_offsets],
            "start": starts[span_offsets],
            "end": np.maximum.reduceat(ends, span_offsets),
            "source_id": windows["source"][span_offsets],
            "source_start": source_starts - source_starts % _EXCERPT_STEP,
            "source_end": source_ends + -source_ends % _EXCERPT_STEP,
        }


def _extract_excerpts(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"], WHITESPACE_TABLE)
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    rows = chunk["spans"].value_parent_indices()
    spans = chunk["spans"].flatten()
    starts = spans.field("source_start")
    ends = spans.field("source_end")
    excerpts = []
    for row, start, end in zip(rows.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        end = min(end, words.counts[row])
        byte_start, byte_end = (
            words.byte_span(row, start, end) if start < end else (0, 0)
        )
        excerpts.append((texts[row] or b"")[byte_start:byte_end])
    return {
        "source_id": chunk["doc_id"].take(rows),
        "source_start": starts,
        "source_end": ends,
        "excerpt": excerpts,
    }


def _check_candidates(chunk: pa.RecordBatch, rule: PassageRule) -> dict:
    """Verify the candidates and extract the shared spans with the state of each shingle.

    A minimum-length span is unresolved if candidates cover it but it is not fully removed.
    """
    words = Words(chunk["text"], WHITESPACE_TABLE)
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    passages = _verify_passages(words, chunk["candidates"], rule)
    spans = [[] for _ in texts]
    for row, record in enumerate(chunk.select(["candidates", "shared"]).to_pylist()):
        if words.counts[row] < rule.min_words:
            continue
        is_remaining = ~_coverage_mask(passages[row], words.counts[row])
        is_unmatched = ~_coverage_mask(record["candidates"] or [], words.counts[row])
        is_unresolved = _sliding_any(is_remaining, rule.min_words) & ~_sliding_any(
            is_unmatched, rule.min_words
        )
        states = np.where(
            _sliding_any(is_remaining, rule.shingle_words), LEFT, REMOVED
        ).astype(np.int8)
        states[~_sliding_any(np.pad(is_unresolved, rule.width - 1), rule.width)] = (
            SETTLED
        )
        for start, end in (
            span.values() for span in record["shared"] if span["start"] < len(states)
        ):
            span_states = states[start:end].copy()
            span_states[end - rule.overhang - start :] = BEYOND
            byte_start, byte_end = words.byte_span(
                row, start, start + len(span_states) + rule.overhang
            )
            excerpt = texts[row][byte_start:byte_end]
            spans[row].append(
                {"start": start, "text": excerpt, "states": span_states.tobytes()}
            )
    return {name: chunk[name] for name in DOCUMENT_KEY} | {
        "passages": passages,
        "spans": spans,
    }


def _coverage_mask(spans: list[dict], n_words: int) -> np.ndarray:
    covered = np.zeros(n_words, bool)
    for span in spans:
        covered[span["start"] : span["end"]] = True
    return covered


def _sliding_any(flags: np.ndarray, size: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of length ``size``."""
    prefix_sums = arrays.counts_to_offsets(flags)
    return prefix_sums[size:] > prefix_sums[:-size]


def _remove_passages(chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"], WHITESPACE_TABLE)
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    passages = [
        drop_nested_passages(doc_passages or [])
        for doc_passages in chunk["passages"].to_pylist()
    ]
    n_removed = np.zeros(len(chunk), np.int64)
    for row, doc_passages in enumerate(passages):
        segments, word_offset, byte_offset = [], 0, 0
        for passage in doc_passages:
            byte_start, byte_end = words.byte_span(
                row, passage["start"], passage["end"]
            )
            segments.append(texts[row][byte_offset:byte_start])
            n_removed[row] += passage["end"] - max(passage["start"], word_offset)
            word_offset = passage["end"]
            byte_offset = byte_end
        if doc_passages:
            texts[row] = b"".join([*segments, texts[row][byte_offset:]])
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "passages": passages,
        "text": texts,
    }


def _verify_passages(
    words: Words, candidates: pa.ListArray, rule: PassageRule
) -> list[list[dict]]:
    """Return each text's verified passages ordered by position, excluding nested passages."""
    flat_candidates = candidates.flatten()
    tokens, offsets = words.shingles(rule.shingle_words)
    excerpt_tokens, excerpt_offsets = Words(
        flat_candidates.field("excerpt"), WHITESPACE_TABLE
    ).shingles(rule.shingle_words)
    passages = [[] for _ in range(len(candidates))]
    rows = candidates.value_parent_indices().to_pylist()
    for i, (row, candidate) in enumerate(zip(rows, flat_candidates.to_pylist())):
        query_tokens = tokens[offsets[row] : offsets[row + 1]][
            candidate["start"] : candidate["end"]
        ]
        source_tokens = excerpt_tokens[excerpt_offsets[i] : excerpt_offsets[i + 1]]
        matches = find_span_matches(
            DistinctTokenCounter(query_tokens),
            DistinctTokenCounter(source_tokens),
            rule.width,
            rule.min_similarity,
        )
        passages[row] += (
            rule.passage(
                match, *map(candidate.get, ("start", "source_id", "source_start"))
            )
            for match in matches
            if match.similarity >= rule.min_similarity
        )
    return [drop_nested_passages(doc_passages) for doc_passages in passages]
