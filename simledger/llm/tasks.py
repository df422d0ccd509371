"""Helpers for running this package's Arrow code in Spark tasks on size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from simledger.llm.arrays import counts_to_offsets, run_offsets
from simledger.sources import files
from simledger.sources.scratch import scratch_path

CHUNK_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


@cache
def _ship_library(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, so the executors already have it.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{scratch_path(spark)}.zip"
    files.write_bytes_atomically(spark, path, buffer.getvalue())
    context.addPyFile(path)


def prepare_task_schema(rows: DataFrame, ddl: str) -> pa.Schema:
    """Ship this library to the executors and return the Arrow schema for ``ddl``."""
    _ship_library(rows.sparkSession.sparkContext)
    return to_arrow_schema(StructType.fromDDL(ddl))


def chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of about ``limit`` bytes of ``text``. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        boundaries = run_offsets(counts_to_offsets(sizes)[:-1] // limit)
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[dict]], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dictionaries of columns."""
    schema = prepare_task_schema(rows, ddl)

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)

    return rows.mapInArrow(process_partition, ddl)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    ddl: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to each chunk of ``rows``, which must have a ``text`` column."""
    return map_batches(rows, lambda batches: map(work, chunks(batches, limit)), ddl)


def apply_text_udf(
    rows: DataFrame, work: Callable[[pa.Array], dict], ddl: str
) -> Column:
    """Apply ``work`` to ``text`` as a struct-valued Arrow UDF. No other column leaves the JVM."""
    schema = prepare_task_schema(rows, ddl)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            work(chunk["text"])
            for chunk in chunks(pa.table({"text": texts}).to_batches())
        )
        structs = [
            pa.RecordBatch.from_pydict(columns, schema).to_struct_array()
            for columns in results
        ]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    return F.arrow_udf(process_texts, ddl)("text")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so that retries never expose a partial file."""
    file_system, fs_path = resolve_filesystem(path)
    folder, _, name = fs_path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output path. Raises ``FileExistsError`` if it is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.qualified(spark, folder)
