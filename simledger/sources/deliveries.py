"""List and read delivered Parquet files, handling schema drift in their time columns."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.model import TableSpec
from simledger.primitives.concurrency import parallel_map
from simledger.primitives.rows import union_by_name
from simledger.sources import files
from simledger.sources.conform import conform

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


class DeliveredFile(NamedTuple):
    path: str
    # Path relative to the listed directory; empty if the file itself was listed.
    name: str
    size: int
    modified_us: int

    @property
    def version(self) -> str:
        """A version identifier that changes whenever the file is rewritten."""
        return f"{self.path} {self.size} {self.modified_us}"


def list_files(spark: SparkSession, path: str) -> list[DeliveredFile]:
    """Recursively list data files at a path, skipping names that start with a dot or underscore."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(files.literal_path(path)).filter("length > 0")
    rows = files_df.select(
        "path", "length", F.unix_micros("modificationTime")
    ).collect()
    root = files.qualified(spark, path)
    all_files = (
        DeliveredFile(row[0], row[0].removeprefix(root).lstrip("/"), *row[1:])
        for row in rows
    )
    return sorted(
        f for f in all_files if not any(p[:1] in ("_", ".") for p in f.name.split("/"))
    )


def read_raw(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files with their inferred schema, treating nanosecond timestamps as longs."""
    paths = list(map(files.literal_path, paths))
    try:
        return spark.read.parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    # Only schema inference needs this config, so avoid changing the caller's session.
    inference_session = spark.newSession()
    inference_session.conf.set(NANOS_AS_LONG, "true")
    return spark.read.schema(inference_session.read.parquet(*paths).schema).parquet(
        *paths
    )


def group_by_schema(
    spark: SparkSession, input_files: Sequence[DeliveredFile]
) -> list[list[str]]:
    """Group file paths by Parquet schema."""
    paths = [file.path for file in input_files]
    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        paths, parallel_map(spark, partial(files.parquet_layout, spark), paths)
    ):
        paths_by_schema[schema].append(path)
    return list(paths_by_schema.values())


def read_conformed(
    spark: SparkSession, input_files: Sequence[DeliveredFile], spec: TableSpec
) -> DataFrame:
    """Read and conform files using each file's own schema. Raise if a file is missing a column."""
    if not input_files:
        return conform(spark.read.schema(spec.raw_schema).parquet(), spec)
    return union_by_name(
        conform(read_raw(spark, *paths), spec)
        for paths in group_by_schema(spark, input_files)
    )
