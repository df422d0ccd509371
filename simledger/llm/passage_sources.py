"""Find the sources of unresolved spans among all documents that contain their shingles.

Enumerating pairs of documents that share a frequent line is quadratic in their number, so pairs
are never shuffled or stored:

1. Drop shingles that occur in only one document. Split the rest of each text into runs, and
   deduplicate identical source runs, keeping the lowest id.
2. A matching source lacks few of a span's shingles, so it must contain one of the rarest (prefix
   filtering). To remove more text, it must also contain one that is not removed yet. The less
   frequent of these two sets becomes the span's probes.
3. Assign a probe's query runs and the source runs that contain it to one group. Probes with similar
   sets of sources share a group. Split large groups into tiles of bounded size.
4. Within a tile, verify each query run against its sources in ascending id order. Each passage
   found prunes the remaining sources with no shingle outside it. Of the sources that share the same
   shingles with the run, only one is checked, unless a different shingle order could match more.
"""

import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, pairwise
from operator import and_, or_

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.llm import arrays
from simledger.llm.compact_windows import DistinctTokenCounter, find_span_matches
from simledger.llm.exchange import KeyExchange, ChunkState
from simledger.llm.passages import PASSAGE_SCHEMA, PassageRule, drop_nested_passages
from simledger.llm.tasks import Batches, map_batches
from simledger.llm.words import WHITESPACE_TABLE, Words
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import shuffle_partitions, union_by_name
from simledger.sources.scratch import materialize

# Shingle states: outside all unresolved spans (SETTLED), or inside one and already removed (REMOVED)
# or still remaining (LEFT). Shingles past the end of a span (BEYOND) are only used for comparison.
SETTLED, REMOVED, LEFT, BEYOND = range(4)

# Approximate number of shingles per tile on each side (source runs and query runs).
TILE_SHINGLES = 200_000

# Bit flags for a run's shingles.
_IS_SHARED, _IS_LEFT = 1, 2


def find_additional_passages(spans: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each verified ``passage`` of the unresolved spans, with ``doc_id`` and ``text_hash``.

    ``spans`` has those two columns, a ``start`` word offset, ``text`` and per-shingle ``states``.
    """
    runs = _RunExchange(rule).run(spans)
    runs = materialize(runs.withColumn("run", F.xxhash64(*runs.columns)))
    members = _assign_runs_to_groups(runs)

    is_query, size = F.col("asks"), F.col("size")
    grid_shapes = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_query, size)) / TILE_SHINGLES).alias("n_rows"),
        F.ceil(F.sum(F.when(~is_query, size)) / TILE_SHINGLES).alias("n_columns"),
    )
    payloads = runs.drop("size", "digest", "probes")
    assignments = lookup_join(members, materialize(grid_shapes), ["group"]).join(
        payloads, "run"
    )
    # Replicate each query run across one row of tiles, and each source run across one column.
    for axis, count_col, is_fixed in (
        ("row", "n_rows", is_query),
        ("column", "n_columns", ~is_query),
    ):
        bucket = F.pmod("run", count_col)
        all_buckets = F.sequence(F.lit(0), F.col(count_col) - 1)
        assignments = assignments.withColumn(
            axis, F.explode(F.when(is_fixed, F.array(bucket)).otherwise(all_buckets))
        )
    tiles = (
        assignments.withColumn("tile", F.xxhash64("group", "row", "column"))
        .drop("run", "group", "row", "column", "n_rows", "n_columns")
        .repartition(shuffle_partitions(runs), "tile")
        .sortWithinPartitions("tile", "asks", "doc_id", "start", "text_hash")
    )
    search = partial(_search_tiles, rule=rule)
    return map_batches(
        tiles, search, f"doc_id long, text_hash long, passage {PASSAGE_SCHEMA}"
    )


def _assign_runs_to_groups(runs: DataFrame) -> DataFrame:
    """Return each ``run`` per ``group``, with its ``size`` and role: query (``asks``) or source.

    A probe's group is the min-hash of the source runs that contain it. A query row lists its
    ``probes`` for this group and those of ``earlier`` groups, whose sources are compared there.
    """
    canonical_run = F.min(F.struct("doc_id", "start", "run", "size", "tokens")).alias(
        "lowest"
    )
    sources = runs.groupBy("digest").agg(canonical_run).select("lowest.*")
    distinct_tokens = F.array_distinct(F.slice("tokens", 1, F.col("size")))
    postings = sources.select(
        "run", "doc_id", "size", F.explode(distinct_tokens).alias("token")
    )
    probes = runs.select("run", "doc_id", "size", F.explode("probes").alias("token"))

    probe_tokens = materialize(
        probes.groupBy("token").agg(F.max("doc_id").alias("last"))
    )
    postings = materialize(
        lookup_join(
            postings, probe_tokens, ["token"], "semi", where=F.expr("doc_id < last")
        )
    )
    groups = materialize(
        postings.groupBy("token").agg(
            F.min("run").alias("group"), F.min("doc_id").alias("first")
        )
    )
    preceding_window = (
        Window.partitionBy("run")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    query_runs = (
        lookup_join(probes, groups, ["token"], where=F.expr("first < doc_id"))
        .groupBy("group", "run", "size")
        .agg(F.collect_set("token").alias("probes"))
        .withColumn(
            "earlier", F.flatten(F.collect_list("probes").over(preceding_window))
        )
    )
    source_runs = (
        lookup_join(postings, groups, ["token"])
        .select("group", "run", "size")
        .distinct()
    )
    return materialize(
        union_by_name([query_runs, source_runs]).withColumn(
            "asks", F.isnotnull("probes")
        )
    )


def _search_tiles(batches: Batches, rule: PassageRule) -> Iterator[dict]:
    """Match each tile's query runs against its source runs.

    The input must be sorted by tile, with each tile's sources first and in ascending id order.
    """
    tile = source_index = None
    for batch in batches:
        results = []
        for run, tokens in zip(
            batch.drop_columns("tokens").to_pylist(), batch["tokens"]
        ):
            if run["tile"] != tile:
                tile = run["tile"]
                source_index = _SourceIndex(rule)
            if run["asks"]:
                passages = drop_nested_passages(
                    source_index.search(run, tokens.values.to_numpy())
                )
                results += (
                    (run["doc_id"], run["text_hash"], passage) for passage in passages
                )
            else:
                source_index.add(run, tokens.values.to_numpy()[: run["size"]])
        if results:
            yield dict(zip(("doc_id", "text_hash", "passage"), zip(*results)))


class _SourceIndex:
    """Inverted index of a tile's sources in ascending id order. Sets of sources are bitmasks."""

    def __init__(self, rule: PassageRule):
        self._rule = rule
        self._ids: list[int] = []
        self._runs: list[tuple[int, DistinctTokenCounter]] = []
        self._holders: dict[int, int] = defaultdict(int)

    def add(self, run: dict, tokens: np.ndarray) -> None:
        bit = 1 << len(self._ids)
        self._ids.append(run["doc_id"])
        self._runs.append((run["start"], source := DistinctTokenCounter(tokens)))
        for token in source.distinct.tolist():
            self._holders[token] |= bit

    def search(self, run: dict, tokens: np.ndarray) -> Iterator[dict]:
        """Yield a run's passages, skipping any that must be nested in one from a lower-id source."""
        rule = self._rule
        flags = np.frombuffer(run["marks"], np.uint8)
        candidates = (1 << bisect_left(self._ids, run["doc_id"])) - 1
        candidates &= self._with_any(run["probes"]) & ~self._with_any(run["earlier"])
        candidates &= self._with_any(tokens[flags & _IS_LEFT > 0].tolist())
        if not candidates:
            return
        # For each position, find the sources with a shingle before it, and with one at or after it.
        token_masks = [
            self._holders.get(token, 0) & candidates for token in tokens.tolist()
        ]
        prefix_masks = list(accumulate(token_masks, or_, initial=0))
        suffix_masks = list(accumulate(reversed(token_masks), or_, initial=0))[::-1]
        candidates &= reduce(
            or_, map(and_, prefix_masks[1:], suffix_masks[rule.width - 1 :]), 0
        )

        shared_tokens = tokens[flags & _IS_SHARED > 0].tolist()
        mask_counts = Counter(
            self._holders.get(token, 0) & candidates for token in set(shared_tokens)
        )
        min_overlap = rule.needed - (len(shared_tokens) - mask_counts.total())
        query = DistinctTokenCounter(tokens)
        distinct_masks = set(token_masks)
        max_ends = np.zeros(len(tokens), np.int64)
        while candidates:
            bit = candidates & -candidates
            candidates ^= bit
            source_idx = bit.bit_length() - 1
            order_matters = False
            source_start, source = self._runs[source_idx]
            if (
                sum(count for mask, count in mask_counts.items() if mask & bit)
                >= min_overlap
            ):
                matches = find_span_matches(
                    query, source, rule.width, rule.min_similarity, max_ends
                )
                for match in matches:
                    if match.similarity < rule.min_similarity:
                        order_matters = True
                        continue
                    candidates &= prefix_masks[match.start] | suffix_masks[match.end]
                    max_ends[match.start :] = np.maximum(
                        max_ends[match.start :], match.end
                    )
                    yield rule.passage(
                        match, run["start"], self._ids[source_idx], source_start
                    )
            if not order_matters:
                candidates ^= _find_equivalent_bits(bit, candidates, distinct_masks)

    def _with_any(self, tokens: Iterable[int]) -> int:
        return reduce(or_, (self._holders.get(token, 0) for token in tokens), 0)


def _find_equivalent_bits(bit: int, candidates: int, masks: Iterable[int]) -> int:
    """Return the bits of ``candidates`` that are set in exactly the same masks as ``bit``."""
    for mask in masks:
        if not (candidates := candidates & (mask if mask & bit else ~mask)):
            break
    return candidates


class _RunExchange(KeyExchange):
    """Split spans into runs of shingles that occur in multiple documents and are unresolved in any.

    A run's ``tokens`` and ``marks`` cover its ``size`` shingles plus the few that overlap its last
    word. Runs with the same shared shingles at the same positions have the same ``digest``.
    """

    _holding = [("key", "u8"), ("n", "i8"), ("first", "i8")]
    question = np.dtype([*_holding, ("is_shared", "?"), ("in_doubt", "?")])
    reply = np.dtype(_holding)
    _columns = {
        "doc_id": "long",
        "text_hash": "long",
        "start": "int",
        "size": "int",
        "digest": "binary",
        "marks": "binary",
        "tokens": "array<long>",
        "probes": "array<long>",
    }
    result = ", ".join(map(" ".join, _columns.items()))
    questions_per_byte = 1 / 6

    def __init__(self, rule: PassageRule):
        self.rule = rule

    def ask(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, ChunkState]:
        """Emit one request per distinct shingle.

        The chunk state stores the spans' text, which is much smaller than their shingles.
        """
        tokens, _, doc_ids, states = self._shingles(chunk)
        in_span_idx = np.flatnonzero(states != BEYOND)
        in_span_idx = in_span_idx[np.argsort(tokens[in_span_idx])]
        shingles = arrays.records(
            self.question,
            key=tokens[in_span_idx],
            n=np.ones(len(in_span_idx), np.int64),
            first=doc_ids[in_span_idx],
            is_shared=np.zeros(len(in_span_idx), bool),
            in_doubt=states[in_span_idx] != SETTLED,
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        return self._merged(shingles), {
            "spans": np.frombuffer(sink.getvalue(), np.uint8)
        }

    def answer(
        self, requests: np.ndarray, chunk: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        merged = self._merged(requests)
        key_idx = arrays.offsets_to_segment_ids(arrays.run_offsets(requests["key"]))
        needs_reply = (merged["is_shared"] & merged["in_doubt"])[key_idx]
        fields = {name: merged[name][key_idx[needs_reply]] for name in self.reply.names}
        return arrays.records(self.reply, **fields), chunk[needs_reply]

    def conclude(self, chunk_state: ChunkState, replies: np.ndarray) -> dict:
        spans = pa.ipc.open_stream(pa.py_buffer(chunk_state["spans"])).read_next_batch()
        runs = list(self._runs(spans, replies)) if len(replies) else []
        return {name: [run[name] for run in runs] for name in self._columns}

    def _shingles(self, spans: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the spans' tokens and offsets, and each token's document id and state."""
        tokens, offsets = Words(spans["text"], WHITESPACE_TABLE).shingles(
            self.rule.shingle_words
        )
        doc_ids = np.repeat(spans["doc_id"].to_numpy(), np.diff(offsets))
        return tokens, offsets, doc_ids, arrays.flatten_strings(spans["states"])[0]

    def _merged(self, requests: np.ndarray) -> np.ndarray:
        """Aggregate requests into one per key. The input must be sorted by key."""
        starts = arrays.run_offsets(requests["key"])[:-1]
        merged = requests.take(starts)
        merged["n"] = np.add.reduceat(requests["n"], starts)
        merged["first"] = np.minimum.reduceat(requests["first"], starts)
        for flag in ("is_shared", "in_doubt"):
            merged[flag] = np.logical_or.reduceat(requests[flag], starts)
        merged["is_shared"] |= merged["first"] < np.maximum.reduceat(
            requests["first"], starts
        )
        return merged

    def _runs(self, spans: pa.RecordBatch, replies: np.ndarray) -> Iterator[dict]:
        """Split spans into runs wherever at least ``width`` consecutive shingles are unshared.

        A shingle's cost is its frequency if it is unresolved here and occurs in a lower id, else 0.
        """
        width = self.rule.width
        min_overlap = self.rule.needed
        tokens, offsets, doc_ids, states = self._shingles(spans)
        replies = replies.take(np.argsort(replies["key"]))
        replies = replies.take(np.searchsorted(replies["key"], tokens), mode="clip")
        shared_idx = np.flatnonzero((replies["key"] == tokens) & (states != BEYOND))
        replies = replies.take(shared_idx)
        states = states[shared_idx]
        rows = arrays.offsets_to_segment_ids(offsets)[shared_idx]
        costs = replies["n"] * (
            (states != SETTLED) & (replies["first"] < doc_ids[shared_idx])
        )
        is_remaining = (states == LEFT) & (costs > 0)

        span_metadata = spans.select(["doc_id", "text_hash", "start"]).to_pylist()
        boundaries = arrays.run_offsets(
            rows, np.cumsum(np.diff(shared_idx, prepend=shared_idx[:1]) > width)
        )
        for run_slice in (
            slice(start, end)
            for start, end in pairwise(boundaries)
            if end - start >= min_overlap
        ):
            row = rows[run_slice.start]
            run_start = shared_idx[run_slice.start]
            positions = shared_idx[run_slice] - run_start
            size = int(positions[-1]) + 1
            run_tokens = tokens[run_start : offsets[row + 1]][
                : size + self.rule.overhang
            ].view(np.int64)
            is_probe = _select_probes(
                positions, costs[run_slice], is_remaining[run_slice], width, min_overlap
            )
            flags = np.zeros(len(run_tokens), np.uint8)
            flags[positions] = _IS_SHARED + _IS_LEFT * is_remaining[run_slice]
            yield span_metadata[row] | {
                "start": span_metadata[row]["start"] + int(run_start - offsets[row]),
                "size": size,
                "digest": hashlib.blake2b(
                    np.append(positions, run_tokens[positions]), digest_size=16
                ).digest(),
                "marks": flags.tobytes(),
                "tokens": run_tokens,
                "probes": np.unique(run_tokens[positions[is_probe]]),
            }


def _select_probes(
    positions: np.ndarray,
    costs: np.ndarray,
    is_remaining: np.ndarray,
    width: int,
    min_overlap: int,
) -> np.ndarray:
    """Return a mask of the run's shingles to use as probes.

    Any source that has ``min_overlap`` of ``width`` consecutive shingles, and could remove more
    text, contains at least one probe.
    """
    if not is_remaining.any() or np.ptp(positions[costs > 0]) + 1 < width:
        return np.zeros(len(positions), bool)
    max_missing = width - min_overlap
    positions = positions + max_missing
    padded_costs, remaining_costs, probe_costs = np.zeros(
        (3, positions[-1] + 1 + max_missing), np.int64
    )
    padded_costs[positions], remaining_costs[positions] = costs, costs * is_remaining
    windows = sliding_window_view(np.arange(len(padded_costs)), width)
    windows = windows[np.count_nonzero(padded_costs[windows], axis=1) >= min_overlap]
    rarest_idx = (
        windows[:, :1]
        + np.argsort(padded_costs[windows], axis=1, kind="stable")[:, : max_missing + 1]
    )
    use_rarest = padded_costs[rarest_idx].sum(axis=1) < remaining_costs[windows].sum(
        axis=1
    )
    probe_costs[windows[~use_rarest]] = remaining_costs[windows[~use_rarest]]
    probe_costs[rarest_idx[use_rarest]] = padded_costs[rarest_idx[use_rarest]]
    return probe_costs[positions] > 0
