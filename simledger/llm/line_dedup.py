"""Incremental line-level deduplication: drop lines that occur in many documents of a corpus.

An exact count table tracks how many documents contain each line. Sharded cuckoo filters hold the
lines whose count has reached the threshold: a line is added when inserts raise its count to the
threshold, and removed when deletes take it below. Cleaning probes the filters and joins only the
few hits with the count table. The index neither stores nor modifies text, so every update is
reversible.

A line's key is the 128-bit hash of the line after trimming ASCII whitespace and lowercasing A to Z.
A null or empty text counts as one empty line.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.arrays import run_offsets
from simledger.llm.cuckoo import CuckooFilter, FilterFullError
from simledger.llm.documents import DOCUMENT_KEY, select_with_key
from simledger.llm.tasks import (
    Batches,
    chunks,
    map_batches,
    map_texts,
    prepare_task_schema,
)
from simledger.primitives.lookup import join_on, lookup_join, salt_hot_keys
from simledger.primitives.rows import SHUFFLE_PARTITIONS
from simledger.sources import files
from simledger.sources.scratch import materialize

MIN_DOCUMENTS = 10
MAX_BROADCAST_BYTES = 64 * 2**20

_LINE_HASH_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "doc_id long, high long, low long",
    "counts": "high long, low long, n_documents long",
    "filters": "shard long, content binary",
}
_LINES_SCHEMA = "doc_id long, text_hash long, line int, high long, low long"


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index. Updates return a new snapshot; this one stays valid."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    min_characters: int
    n_shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = MIN_DOCUMENTS,
        min_characters: int = 1,
        n_shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index.

        Lines with at least ``min_characters`` after trimming are dropped once they occur in
        ``min_documents`` documents. ``n_shards`` defaults to the number of shuffle partitions.
        """
        tables = [
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        ]
        n_shards = n_shards or int(spark.conf.get(SHUFFLE_PARTITIONS))
        return cls(*tables, max(min_documents, 1), min_characters, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        settings = json.loads(files.read_text(spark, f"{folder}/settings.json"))
        tables = [
            spark.read.schema(ddl).parquet(f"{folder}/{name}")
            for name, ddl in _TABLE_SCHEMAS.items()
        ]
        return cls(*tables, **settings)

    def save(self, folder: str) -> None:
        """Write this snapshot to a new folder. It can't be loaded until the write completes."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in _TABLE_SCHEMAS
        }
        spark = self.counts.sparkSession
        files.publish_text(spark, f"{folder}/settings.json", json.dumps(settings))

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Add the documents' lines to the index.

        Inserts are idempotent: each line is counted once per id. Rows with a null id are ignored.
        """
        lines = self._lines(documents.filter("doc_id is not null")).select(
            "doc_id", *_LINE_HASH_COLUMNS
        )
        new_refs = materialize(
            lines.distinct().join(self.references, lines.columns, "anti")
        )
        return self._changed(new_refs, 1, self.references.union(new_refs))

    def delete(self, documents: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``. Unknown and null ids are ignored."""
        ids = materialize(documents.select("doc_id").distinct())
        remaining_refs = materialize(self.references.join(ids, "doc_id", "anti"))
        return self._changed(
            self.references.join(ids, "doc_id", "semi"), -1, remaining_refs
        )

    def clean(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Drop frequent lines from every row, whether or not it is indexed.

        Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each row.
        """
        candidates = materialize(self._possible_hits(documents, max_broadcast_bytes))
        frequent_lines = self.counts.filter(
            F.col("n_documents") >= self.min_documents
        ).select(*_LINE_HASH_COLUMNS)
        lines_to_drop = (
            lookup_join(
                candidates, materialize(frequent_lines), _LINE_HASH_COLUMNS, "semi"
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("line").alias("dropped"))
        )
        joined = join_on(
            select_with_key(documents, "text"),
            lines_to_drop,
            DOCUMENT_KEY,
            "left",
            nulls_match=True,
        )
        schema = "doc_id long, n_lines long, n_dropped long, text string"
        return map_texts(joined, _drop_lines, schema)

    def _lines(self, documents: DataFrame) -> DataFrame:
        hash_chunk = partial(_hash_lines, min_characters=self.min_characters)
        return map_texts(select_with_key(documents, "text"), hash_chunk, _LINES_SCHEMA)

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", F.pmod("high", F.lit(self.n_shards)))

    def _changed(
        self, changed_refs: DataFrame, delta: int, references: DataFrame
    ) -> "LineIndex":
        """Add ``delta`` to the line's count for each changed reference, and update the filters."""
        old_counts = self.counts.select(
            *_LINE_HASH_COLUMNS, "n_documents", F.col("n_documents").alias("n_before")
        )
        counts = materialize(
            old_counts.union(
                changed_refs.select(*_LINE_HASH_COLUMNS, F.lit(delta), F.lit(0))
            )
            .groupBy(*_LINE_HASH_COLUMNS)
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_before").alias("n_before"),
            )
        )
        membership = self._sharded(counts).select(
            "shard",
            "low",
            (F.col("n_before") >= self.min_documents).alias("was_in"),
            (F.col("n_documents") >= self.min_documents).alias("is_in"),
        )
        schema = prepare_task_schema(membership, _TABLE_SCHEMAS["filters"])

        def update_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
            shard = (keys if len(keys) else stored)["shard"][:1]
            return pa.table(
                [shard, [_update_filter(keys, stored).to_bytes()]], schema=schema
            )

        keys_by_shard = membership.filter("was_in or is_in").groupBy("shard")
        filters = keys_by_shard.cogroup(self.filters.groupBy("shard")).applyInArrow(
            update_shard, _TABLE_SCHEMAS["filters"]
        )
        return replace(
            self,
            references=references,
            counts=counts.filter("n_documents > 0").drop("n_before"),
            filters=materialize(filters),
        )

    def _possible_hits(
        self, documents: DataFrame, max_broadcast_bytes: int
    ) -> DataFrame:
        """Return the lines that match the cuckoo filters, including false positives.

        Small filters are broadcast; otherwise lines and filters are cogrouped by shard.
        """
        filter_bytes = self.filters.agg(F.sum(F.length("content"))).first()[0] or 0
        if filter_bytes > max_broadcast_bytes:
            lines = materialize(self._sharded(self._lines(documents)))
            lines, filters, keys = salt_hot_keys(lines, self.filters, ["shard"])
            cogrouped = lines.groupBy(*keys).cogroup(filters.groupBy(*keys))
            return cogrouped.applyInArrow(_probe_shard, _LINES_SCHEMA)

        filters_by_shard = {
            row.shard: CuckooFilter(row.content) for row in self.filters.collect()
        }
        broadcast_filters = documents.sparkSession.sparkContext.broadcast(
            filters_by_shard
        )
        n_shards = self.n_shards
        min_characters = self.min_characters

        def probe_batches(batches: Batches) -> Iterator[dict]:
            for chunk in chunks(batches):
                lines = _hash_lines(chunk, min_characters)
                hits = _probe_filters(
                    broadcast_filters.value, lines["high"] % n_shards, lines["low"]
                )
                yield {name: column.take(hits) for name, column in lines.items()}

        return map_batches(
            select_with_key(documents, "text"), probe_batches, _LINES_SCHEMA
        )


def _hash_lines(chunk: pa.RecordBatch, min_characters: int) -> dict:
    rows, line_numbers, digests = [], [], bytearray()
    for row, text in enumerate(chunk["text"].cast(pa.binary()).to_pylist()):
        for line_number, line in enumerate((text or b"").lower().split(b"\n")):
            key = line.strip()
            if len(key[: 4 * min_characters].decode(errors="ignore")) >= min_characters:
                rows.append(row)
                line_numbers.append(line_number)
                digests += xxhash.xxh3_128_digest(key)
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    rows, line_numbers = np.array(rows, np.int64), np.array(line_numbers, np.int32)
    return {name: chunk[name].take(rows) for name in DOCUMENT_KEY} | {
        "line": line_numbers,
        "high": high,
        "low": low,
    }


def _update_filter(keys: pa.Table, stored: pa.Table) -> CuckooFilter:
    """Apply a shard's changes to its filter. Rebuild it from the exact keys if missing or full."""
    low, was_in, is_in = (keys[name].to_numpy() for name in ("low", "was_in", "is_in"))
    if not len(stored):
        return CuckooFilter.holding(low[is_in])
    shard_filter = CuckooFilter(stored["content"][0].as_py())
    shard_filter.delete(low[was_in & ~is_in])
    try:
        shard_filter.insert(low[is_in & ~was_in])
    except FilterFullError:
        return CuckooFilter.holding(low[is_in])
    return shard_filter


def _probe_filters(
    filters: dict[int, CuckooFilter], shards: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    is_hit = np.zeros(len(keys), bool)
    order = np.argsort(shards)
    shard_offsets = run_offsets(shards[order])
    for start, end in zip(shard_offsets, shard_offsets[1:]):
        rows = order[start:end]
        if shards[rows[0]] in filters:
            is_hit[rows] = filters[shards[rows[0]]].may_contain(keys[rows])
    return np.flatnonzero(is_hit)


def _probe_shard(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.select([*DOCUMENT_KEY, "line", *_LINE_HASH_COLUMNS])
    if not len(stored):
        return lines.slice(0, 0)
    shard_filter = CuckooFilter(stored["content"][0].as_py())
    return lines.filter(shard_filter.may_contain(lines["low"].to_numpy()))


def _drop_lines(chunk: pa.RecordBatch) -> dict:
    n_lines, n_dropped, texts = [], [], []
    original_texts = chunk["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    for text, dropped in zip(original_texts, chunk["dropped"].to_pylist()):
        lines = text.split(b"\n")
        keep_mask = [True] * len(lines)
        for line_number in dropped or ():
            keep_mask[line_number] = False
        n_lines.append(len(lines))
        n_dropped.append(len(dropped or ()))
        texts.append(b"\n".join(compress(lines, keep_mask)))
    return {
        "doc_id": chunk["doc_id"],
        "n_lines": n_lines,
        "n_dropped": n_dropped,
        "text": texts,
    }
