"""Token ids stored as Arrow IPC files that a trainer can memory-map for random access.

Documents are sorted by id and packed into fixed-length sequences, one sequence per row:

    input_ids       fixed_size_list<uint16>, or uint32 for a larger vocabulary
    attention_mask  fixed_size_list<bool>, false for the padding at the end of a file
    documents       list<struct<doc_id, offset, n_tokens>> for documents starting in this sequence

All record batches in a file except the last have the same number of rows, and the file footer
stores each batch's offset. ``_manifest`` is a Parquet table listing the files, written once they
are all complete. Tasks access the output folder through Arrow's file systems.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from simledger.llm.arrays import to_list_array, counts_to_offsets
from simledger.llm.encoding import shared_encoder
from simledger.llm.tasks import (
    Batches,
    chunks,
    resolve_filesystem,
    map_batches,
    prepare_output_folder,
    published,
)
from simledger.primitives.ordering import sort_balanced
from simledger.primitives.rows import shuffle_partitions
from simledger.sources import files

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256

_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int32()), ("n_tokens", pa.int64())]
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_sequences: int = BATCH_SEQUENCES,
) -> DataFrame:
    """Tokenize every row, append ``end_id`` to it, and write the token ids to an empty folder.

    A null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written
    consecutively, and null ids sort last. Returns the manifest: each file's ``path``,
    ``n_documents``, ``n_sequences``, ``n_tokens``, and ``start``, the token count of earlier files.
    """
    spark = documents.sparkSession
    folder = prepare_output_folder(spark, folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    token_dtype = np.uint16 if max_token_id < 2**16 else np.uint32
    sorted_documents = sort_balanced(
        documents.select(F.col("doc_id").cast("long"), "text"),
        [F.asc_nulls_last("doc_id"), F.xxhash64("text")],
    )
    write_partition = partial(
        _write_file,
        folder=folder,
        definition=spark.sparkContext.broadcast(definition),
        end_id=end_id,
        layout=_Layout(sequence_length, batch_sequences, token_dtype),
    )
    schema = "path string, n_documents long, n_sequences long, n_tokens long"
    # An unpartitioned window is safe here because there is at most one row per task.
    start = F.sum("n_tokens").over(Window.orderBy("path")) - F.col("n_tokens")
    manifest = map_batches(sorted_documents, write_partition, schema).withColumn(
        "start", start
    )
    manifest.write.parquet(f"{folder}/_manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    folder = files.qualified(spark, folder)
    manifest = spark.read.parquet(
        files.literal_path(f"{folder}/_manifest") + "/*.parquet"
    )
    return manifest.withColumn("path", F.concat(F.lit(f"{folder}/"), "path"))


def read_documents(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    ``start`` is the document's global token offset, excluding padding. The checksum is computed
    over its token ids as little-endian 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    paths = manifest.select("path", "start").repartition(shuffle_partitions(manifest))
    read_partition = partial(_read_files, with_ids=with_ids)
    return map_batches(paths, read_partition, schema + ", ids array<long>" * with_ids)


class TokenFile:
    """A zero-copy reader of one local token file for training: ``ids, mask = file[i]``."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(pa.memory_map(resolve_filesystem(path)[1]))
        last_index = self._reader.num_record_batches - 1
        self._batch_rows = len(self._reader.get_batch(0))
        self._rows = last_index * self._batch_rows + len(
            self._reader.get_batch(last_index)
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row_index = divmod(range(self._rows)[number], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        ids = batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True)
        return ids, batch["attention_mask"][row_index].values


@dataclass(frozen=True)
class _Layout:
    length: int
    batch_sequences: int
    dtype: type

    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(self.dtype), self.length),
                "attention_mask": pa.list_(pa.bool_(), self.length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )


class _SequencePacker:
    """Buffers tokens, and metadata for the documents starting in them, until a batch is full."""

    def __init__(self, layout: _Layout):
        self._layout = layout
        self._ids = np.empty(0, layout.dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> Batches:
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + counts_to_offsets(sizes)[:-1]]
        )
        self._sizes = np.concatenate([self._sizes, sizes])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, ids.astype(self._layout.dtype)])
        while len(self._ids) >= (
            batch_tokens := self._layout.length * self._layout.batch_sequences
        ):
            yield self._take(batch_tokens)

    def finish(self) -> Batches:
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        length = self._layout.length
        ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % length))
        doc_offsets = np.searchsorted(self._starts, np.arange(0, len(ids) + 1, length))
        fields = [self._doc_ids, (self._starts % length).astype(np.int32), self._sizes]
        documents = pa.StructArray.from_arrays(
            [f[: doc_offsets[-1]] for f in fields], fields=_DOCUMENT_TYPE
        )
        self._ids, self._starts = (
            self._ids[n_tokens:],
            self._starts[doc_offsets[-1] :] - n_tokens,
        )
        self._doc_ids, self._sizes = (
            self._doc_ids[doc_offsets[-1] :],
            self._sizes[doc_offsets[-1] :],
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, length),
            pa.FixedSizeListArray.from_arrays(np.arange(len(ids)) < n_tokens, length),
            to_list_array(documents, doc_offsets),
        ]
        return pa.record_batch(columns, schema=self._layout.schema())


def _write_file(
    batches: Batches, folder: str, definition: Broadcast, end_id: int, layout: _Layout
) -> Iterator[dict]:
    text_chunks = chunks(batches)
    if (first_chunk := next(text_chunks, None)) is None:
        return
    # Disable tokenizer threading by default, since Spark allocates each task's cores.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = shared_encoder(definition.value)
    packer = _SequencePacker(layout)
    name = f"tokens-{TaskContext.get().partitionId():08d}.arrow"
    n_documents = 0
    n_tokens = 0
    with published(f"{folder}/{name}") as file, pa.ipc.new_file(
        file, layout.schema()
    ) as writer:
        for chunk in chain([first_chunk], text_chunks):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            for batch in packer.add(chunk["doc_id"], ids, np.diff(offsets) + 1):
                writer.write_batch(batch)
            n_documents += len(chunk)
            n_tokens += len(ids)
            # Arrow's memory pool would otherwise retain pages from the encoder's freed hash tables.
            pa.default_memory_pool().release_unused()
        for batch in packer.finish():
            writer.write_batch(batch)
    yield {
        "path": [name],
        "n_documents": [n_documents],
        "n_sequences": [-(-n_tokens // layout.length)],
        "n_tokens": [n_tokens],
    }


def _read_files(batches: Batches, with_ids: bool) -> Iterator[dict]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        for doc_ids, ids, offsets in _iter_complete_documents(entry["path"]):
            columns = {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])
                ],
            }
            yield columns | (
                {"ids": to_list_array(ids.astype(np.int64), offsets)}
                if with_ids
                else {}
            )
            start += len(ids)


def _iter_complete_documents(
    path: str,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and offsets of the documents that end in each batch."""
    file_system, fs_path = resolve_filesystem(path)
    ids = np.empty(0, "<u4")
    documents = pa.array([], _DOCUMENT_TYPE)
    with file_system.open_input_file(fs_path) as file, pa.ipc.open_file(file) as reader:
        for batch in map(reader.get_batch, range(reader.num_record_batches)):
            unmasked = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([ids, unmasked.to_numpy()])
            documents = pa.concat_arrays([documents, batch["documents"].flatten()])
            offsets = counts_to_offsets(documents.field("n_tokens").to_numpy())
            offsets = offsets[offsets <= len(ids)]
            yield documents.field("doc_id")[: len(offsets) - 1], ids[
                : offsets[-1]
            ], offsets
            ids, documents = ids[offsets[-1] :], documents[len(offsets) - 1 :]
