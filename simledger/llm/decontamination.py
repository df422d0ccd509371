"""Detect and remove benchmark contamination using suffix arrays over the training text.

The corpus is sharded within its existing partitions, and each shard gets a word-level suffix array.
Every suffix of every benchmark item is binary-searched in every shard to find the length and
position of its longest exact match. The search does not shuffle corpus text. The benchmark is
broadcast in blocks of bounded size, and each block requires one scan of the corpus.

Words are runs of letters and digits, compared exactly after ASCII lowercasing. Null text has no
words. Rows with the same ID and text count as one document, and a null ID is treated like any
other ID. Items that share an ``item_id`` count as one item. Items with a null ``item_id``
contribute to the matched word count but are omitted from ``item_ids``.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    merged_span_offsets,
)
from simledger.llm.documents import DOCUMENT_KEY, select_with_key, exclude_documents
from simledger.llm.suffix_array import SENTINEL, SuffixArray
from simledger.llm.tasks import map_texts
from simledger.llm.words import ALPHANUMERIC_TABLE, Words
from simledger.primitives.ordering import select_first_per_key
from simledger.primitives.rows import union_by_name

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 4 * 2**20


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match for each benchmark item that shares a word with the corpus.

    The output contains ``item_id``, ``n_words`` and one match location: ``doc_id`` and the 0-based
    word offsets ``doc_start`` and ``item_start``.
    """
    schema = (
        "item_id string, n_words long, doc_id long, doc_start long, item_start long"
    )
    matches = _search(documents, benchmark, _Shard.longest_by_item, schema, block_bytes)
    return select_first_per_key(
        matches,
        ["item_id"],
        latest=["n_words"],
        lowest=["doc_id", "doc_start", "item_start"],
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    A match is ``window`` consecutive words of an item, or the entire item if it is shorter. The
    output contains the document key, ``n_words``, ``n_hit`` (words covered by a match), the sorted
    ``item_ids``, the word ``spans`` matched by each item, and ``contaminated``, which is true when
    ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.
    """
    schema = "doc_id long, text_hash long, n_words long, item_id string, start long, end long"
    find_spans = partial(_Shard.quoted_spans, window=window)
    spans = _search(documents, benchmark, find_spans, schema, block_bytes)
    preceding_rows = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.col("end") - F.greatest("start", F.max("end").over(preceding_rows))
    span = F.when(F.col("end") > 0, F.struct("start", "end", "item_id"))
    n_hit = F.col("n_hit")
    return (
        spans.withColumn("newly_hit", F.greatest(n_new_hits, F.lit(0)))
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_set(span)).alias("spans"),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        )
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by ``measure_contamination`` with the given options."""
    return exclude_documents(
        documents,
        measure_contamination(documents, benchmark, **options).filter("contaminated"),
    )


class _BenchmarkBlock:
    """A benchmark block with its words dictionary-encoded from 1. Each word starts one suffix."""

    def __init__(self, items: pa.Table):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        encoded = words.strings().dictionary_encode()
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.symbols = encoded.indices.to_numpy() + 1
        self.offsets = words.offsets


class _Shard:
    """A suffix array over a batch of documents, with the longest match for each item suffix."""

    def __init__(self, chunk: pa.RecordBatch, items: _BenchmarkBlock):
        self.chunk, self.items = chunk, items
        words = Words(chunk["text"], ALPHANUMERIC_TABLE)
        # Sentinels stop matches at out-of-vocabulary words and document boundaries.
        symbols = pc.add(pc.index_in(words.strings(), items.vocabulary), 1).fill_null(
            SENTINEL
        )
        self.index = SuffixArray(
            np.insert(symbols.to_numpy(), words.offsets[1:], SENTINEL)
        )
        self.n_words = words.counts
        self.doc_starts = words.offsets + np.arange(len(words.offsets))

        self.item = offsets_to_segment_ids(items.offsets)
        self.suffix = np.arange(len(self.item))
        self.matched, self.matched_at = self.index.longest_matches(
            items.symbols, self.suffix, items.offsets[self.item + 1] - self.suffix
        )

    def longest_by_item(self) -> dict:
        longest_idx = np.lexsort((-self.matched, self.item))[
            run_offsets(self.item)[:-1]
        ]
        longest_idx = longest_idx[self.matched[longest_idx] > 0]
        doc_idx, doc_start = self._locate(self.matched_at[longest_idx])
        return {
            "item_id": self.items.ids.take(self.item[longest_idx]),
            "n_words": self.matched[longest_idx],
            "doc_id": self.chunk["doc_id"].take(doc_idx),
            "doc_start": doc_start,
            "item_start": longest_idx - self.items.offsets[self.item[longest_idx]],
        }

    def quoted_spans(self, window: int) -> dict:
        """Return the merged spans matched by each item, plus one empty span per document."""
        widths = np.minimum(np.diff(self.items.offsets), window)[self.item]
        match_idx = np.flatnonzero(self.matched >= widths)
        low, high = self.index.occurrences(
            self.items.symbols, match_idx, widths[match_idx]
        )
        windows = np.stack([self.item[match_idx], widths[match_idx], low, high - low])
        item_idx, width, low, count = np.unique(windows, axis=1)

        # Offset each item by a multiple of the text length so spans never merge across items.
        size = len(self.index.text)
        starts = self.index.suffixes[concat_ranges(low, count)] + np.repeat(
            item_idx * size, count
        )
        starts, ends = np.sort(starts), np.sort(starts + np.repeat(width, count))
        merged_offsets = merged_span_offsets(starts, ends)
        starts = starts[merged_offsets[:-1]]
        ends = ends[merged_offsets[1:] - 1]
        doc_idx, doc_start = self._locate(starts % size)

        zeros = np.zeros_like(self.n_words)
        doc_idx = np.concatenate([doc_idx, np.arange(len(zeros))])
        item_ids = [
            self.items.ids.take(starts // size),
            pa.nulls(len(zeros), self.items.ids.type),
        ]
        return {name: self.chunk[name].take(doc_idx) for name in DOCUMENT_KEY} | {
            "n_words": self.n_words[doc_idx],
            "item_id": pa.concat_arrays(item_ids),
            "start": np.concatenate([doc_start, zeros]),
            "end": np.concatenate([doc_start + ends - starts, zeros]),
        }

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_idx = np.searchsorted(self.doc_starts, positions, side="right") - 1
        return doc_idx, positions - self.doc_starts[doc_idx]


def _search(
    documents: DataFrame,
    benchmark: DataFrame,
    extract_matches: Callable[[_Shard], dict],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``extract_matches`` to every (shard, benchmark block) pair and union the results."""
    texts = select_with_key(documents, "text")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)

    def scan_corpus(block: Broadcast) -> DataFrame:
        return map_texts(
            texts, lambda chunk: extract_matches(_Shard(chunk, block.value)), schema
        )

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        return items.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(block_items.toArrow())
        )

    return union_by_name(
        scan_corpus(broadcast_block(block_id)) for block_id in range(n_blocks)
    )
