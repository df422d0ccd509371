"""Corpus-wide key lookups for chunks of documents, implemented as a request/response shuffle.

There are about as many shingles or windows as words, so one Spark row for each would take many
times the size of the text. They are shuffled in packets of numpy records instead:

1. Each chunk emits one request per distinct key and saves the state it will need later.
2. Requests are grouped by key range, and those for keys shared with other documents get a response.
3. Responses are grouped by chunk and combined with that chunk's saved state.

This limits skew: even a hot key found in a third of all documents costs its task only one record
per chunk. With very many ranges, each packet would hold just a record or two, so records are first
grouped by coarser ranges, at the cost of an extra shuffle in each direction.
"""

import io
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.llm.arrays import mix64, run_offsets
from simledger.llm.tasks import Batches, chunks, map_batches, prepare_task_schema
from simledger.primitives.rows import shuffle_partitions

REQUESTS_PER_RANGE = 1_000_000
MAX_PACKETS_PER_SENDER = 10_000

_PACKET_SCHEMA = "cell long, lane long, memo_of long, chunks binary, content binary"

ChunkState = dict[str, np.ndarray]


class _MessageBatch(NamedTuple):
    """Records, their source or destination chunk ids, and any serialized chunk states in transit."""

    records: np.ndarray
    chunks: np.ndarray
    memos: dict[int, bytes]


class _ShuffleSpec(NamedTuple):
    """Partitioning for one shuffle: ``n_cells`` hash ranges, each salted into ``n_lanes`` groups.

    If ``n_cells`` is None, each distinct hash value is its own group.
    """

    n_cells: int | None
    n_lanes: int = 1

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        if self.n_cells is None:
            return hashes
        return ((hashes.view(np.uint64) >> 32) * self.n_cells >> 32).view(np.int64)


class KeyExchange(ABC):
    """Base class for key lookups. Subclasses define the requests, responses and final result."""

    # Request and response dtypes. A request has a uniformly distributed unsigned 64-bit ``key``.
    question: np.dtype
    reply: np.dtype
    # Output schema of ``conclude``.
    result: str
    # Estimated requests per byte of text. Used only to size the key ranges.
    questions_per_byte: float

    @abstractmethod
    def ask(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, ChunkState]:
        """Return a chunk's requests and the state to pass to ``conclude``."""

    @abstractmethod
    def answer(
        self, requests: np.ndarray, chunk_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return responses and their destination chunk ids for one range's key-sorted requests."""

    @abstractmethod
    def conclude(self, state: ChunkState, responses: np.ndarray) -> dict:
        """Build one chunk's result columns from its state and responses."""

    def run(self, texts: DataFrame) -> DataFrame:
        """Run the exchange on rows of ``doc_id``, ``text`` and any other columns ``ask`` reads."""
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        min_ranges = math.ceil(
            text_bytes * self.questions_per_byte / REQUESTS_PER_RANGE
        )
        n_ranges = max(min_ranges, shuffle_partitions(texts))
        n_shuffles = math.ceil(math.log(n_ranges, MAX_PACKETS_PER_SENDER))
        cell_counts = [
            math.ceil(n_ranges ** (step / n_shuffles)) for step in range(1, n_shuffles)
        ]
        coarse_specs = [
            _ShuffleSpec(n_cells, math.ceil(n_ranges / n_cells))
            for n_cells in cell_counts
        ]
        request_specs = [*coarse_specs, _ShuffleSpec(n_ranges)]
        response_specs = [*coarse_specs, _ShuffleSpec(None)]

        # Sort so that a retried task produces the same chunks as the original attempt.
        sorted_texts = texts.sortWithinPartitions(*texts.columns)
        packets = map_batches(
            sorted_texts, partial(self._send, to=request_specs[0]), _PACKET_SCHEMA
        )
        for spec in request_specs[1:]:
            packets = _shuffle_and_apply(
                packets, partial(self._pass_on_questions, to=spec), _PACKET_SCHEMA
            )
        packets = _shuffle_and_apply(
            packets, partial(self._serve, to=response_specs[0]), _PACKET_SCHEMA
        )
        for spec in response_specs[1:]:
            packets = _shuffle_and_apply(
                packets, partial(self._pass_on_replies, to=spec), _PACKET_SCHEMA
            )
        return _shuffle_and_apply(packets, self._finish, self.result)

    def _send(self, batches: Batches, to: _ShuffleSpec) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        for chunk_index, chunk in enumerate(chunks(batches)):
            (chunk_id,) = (
                mix64(np.array([partition_id << 32 | chunk_index]))
                .view(np.int64)
                .tolist()
            )
            requests, state = self.ask(chunk)
            np.savez(buffer := io.BytesIO(), **state)
            messages = _MessageBatch(
                requests,
                np.full(len(requests), chunk_id),
                {chunk_id: buffer.getvalue()},
            )
            yield _serialize_packets(messages, requests["key"], to, sender=chunk_id)

    def _pass_on_questions(self, packets: pa.Table, to: _ShuffleSpec) -> dict:
        messages = _deserialize_packets(packets, self.question)
        return _serialize_packets(
            messages, messages.records["key"], to, sender=packets["lane"][0].as_py()
        )

    def _serve(self, packets: pa.Table, to: _ShuffleSpec) -> dict:
        requests, chunk_ids, states = _deserialize_packets(packets, self.question)
        order = np.argsort(requests["key"])
        messages = _MessageBatch(
            *self.answer(requests.take(order), chunk_ids[order]), states
        )
        return _serialize_packets(
            messages, messages.chunks, to, sender=packets["cell"][0].as_py()
        )

    def _pass_on_replies(self, packets: pa.Table, to: _ShuffleSpec) -> dict:
        messages = _deserialize_packets(packets, self.reply)
        return _serialize_packets(
            messages, messages.chunks, to, sender=packets["lane"][0].as_py()
        )

    def _finish(self, packets: pa.Table) -> dict:
        responses, _, states = _deserialize_packets(packets, self.reply)
        (state_bytes,) = states.values()
        return self.conclude(dict(np.load(io.BytesIO(state_bytes))), responses)


def _shuffle_and_apply(
    packets: DataFrame, func: Callable[[pa.Table], dict], ddl: str
) -> DataFrame:
    schema = prepare_task_schema(packets, ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), schema)

    return packets.groupBy("cell", "lane").applyInArrow(process_group, ddl)


def _serialize_packets(
    messages: _MessageBatch, hashes: np.ndarray, to: _ShuffleSpec, sender: int
) -> dict:
    """Serialize records into one packet per destination cell, plus one packet per chunk state.

    Records are stored as byte planes to improve compression, and chunk ids are run-length encoded.
    """
    cells = to.cells(hashes)
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    chunk_ids = messages.chunks[order]
    planes = (
        messages.records.take(order)
        .view(np.uint8)
        .reshape(-1, messages.records.itemsize)
        .T
    )
    cell_offsets = run_offsets(cells)
    chunk_offsets = run_offsets(cells, chunk_ids)
    runs = np.column_stack([chunk_ids[chunk_offsets[:-1]], np.diff(chunk_offsets)])
    first_runs = np.searchsorted(chunk_offsets, cell_offsets)
    n_packets = len(cell_offsets) - 1
    n_states = len(messages.memos)
    return {
        "cell": np.concatenate(
            [cells[cell_offsets[:-1]], to.cells(np.array([*messages.memos], np.int64))]
        ),
        "lane": np.full(n_packets + n_states, sender % to.n_lanes),
        "memo_of": [None] * n_packets + [*messages.memos],
        "chunks": [runs[a:b].tobytes() for a, b in pairwise(first_runs)]
        + [None] * n_states,
        "content": [planes[:, a:b].tobytes() for a, b in pairwise(cell_offsets)]
        + [*messages.memos.values()],
    }


def _deserialize_packets(packets: pa.Table, dtype: np.dtype) -> _MessageBatch:
    parts = [np.empty((0, dtype.itemsize), np.uint8)]
    runs = bytearray()
    states = {}
    for packet in packets.select(["memo_of", "chunks", "content"]).to_pylist():
        if packet["memo_of"] is None:
            parts.append(
                np.frombuffer(packet["content"], np.uint8).reshape(dtype.itemsize, -1).T
            )
            runs += packet["chunks"]
        else:
            states[packet["memo_of"]] = packet["content"]
    chunk_ids = np.repeat(*np.frombuffer(runs, np.int64).reshape(-1, 2).T)
    return _MessageBatch(np.concatenate(parts).ravel().view(dtype), chunk_ids, states)
