"""Streaming file sources for feeds."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from simledger.model import TableSpec
from simledger.sources import deliveries, files
from simledger.sources.conform import conform, select_fields
from simledger.sources.stage import Stage
from simledger.sources.table import Table
from simledger.sources.warehouse import Warehouse

MAX_FILES_PER_BATCH = 10_000
MIN_ROWS_PER_FILE = 10_000


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read raw Parquet files from a landing folder as a conformed stream.

    The schema is inferred from the files present at startup, falling back to the feed's raw schema.
    Files with conflicting schemas are rejected because their timestamps would be misread.
    """
    reader = spark.readStream.schema(_declared_schema(spark, folder, spec))
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the latest file seen.
    reader = reader.option("maxFileAge", "36500d").option("recursiveFileLookup", True)
    return conform(reader.parquet(files.literal_path(folder)), spec)


def replay_feed(
    stage: Stage,
    warehouse: Warehouse,
    spec: TableSpec,
    num_batches: int,
    feed: str | None = None,
) -> DataFrame:
    """Replay a staged feed as a stream of ``num_batches`` batches, if it has enough files.

    A folder is monitored in place, so each run ingests newly added files. A single-file feed can't
    grow or be monitored, so it is split into multiple files in the warehouse.
    """
    feed = feed or spec.name
    folder = stage.path(feed)
    staged_files = deliveries.list_files(stage.spark, stage.path(feed))
    if staged_files and not staged_files[0].name:
        folder = _split_file(
            staged_files[0], warehouse.table(f"inbox/{feed}"), spec, num_batches
        )
        staged_files = deliveries.list_files(stage.spark, folder)
    return read_folder_stream(
        stage.spark, folder, spec, _files_per_batch(len(staged_files), num_batches)
    )


def _split_file(
    file: deliveries.DeliveredFile, inbox: Table, spec: TableSpec, num_batches: int
) -> str:
    if not inbox.exists():
        raw_df = select_fields(
            deliveries.read_raw(inbox.spark, file.path), spec.raw_schema.names
        )
        inbox.overwrite(
            raw_df,
            rows_per_file=_rows_per_file(raw_df, num_batches),
            inputs=[file.version],
        )
    elif file.version not in inbox.inputs():
        raise ValueError(
            f"{file.path} is not the file that this target was streamed from; "
            "to add deliveries, make the feed a folder of files and use a new target"
        )
    return inbox.paths()[0]


def _declared_schema(spark: SparkSession, folder: str, spec: TableSpec) -> StructType:
    groups = deliveries.group_by_schema(spark, deliveries.list_files(spark, folder))
    dfs = [
        select_fields(deliveries.read_raw(spark, g[0]), spec.raw_schema.names)
        for g in groups
    ]
    for paths, df in zip(groups, dfs):
        if df.dtypes != dfs[0].dtypes:
            raise ValueError(
                f"{paths[0]} has {df.dtypes}, but {groups[0][0]} {dfs[0].dtypes}"
            )
    return dfs[0].schema if dfs else spec.raw_schema


def _rows_per_file(raw_df: DataFrame, num_batches: int) -> int:
    """Return a row limit that gives each core one file per batch, while avoiding small files."""
    rows_per_batch = ceil(raw_df.count() / num_batches)
    rows_per_core = ceil(
        rows_per_batch / raw_df.sparkSession.sparkContext.defaultParallelism
    )
    return min(rows_per_batch, max(rows_per_core, MIN_ROWS_PER_FILE))


def _files_per_batch(file_count: int, num_batches: int) -> int:
    """Return the files per batch for an even split, reduced if the last batch would be empty."""
    batch_size = ceil(file_count / num_batches)
    if batch_size * (num_batches - 1) >= file_count:
        batch_size -= 1
    return min(max(batch_size, 1), MAX_FILES_PER_BATCH)
