"""DataFrame helpers for unions, predicates, counting and row replication."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
COPIES_PER_CHUNK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all their columns."""
    union_df = union_by_name(dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def prefix_columns(rows: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Prefix every column except the join keys, to avoid ambiguous names in a self-join."""
    return rows.toDF(
        *(name if name in keys else prefix + name for name in rows.columns)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return all_of(F.col(name).isNotNull() for name in columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def count_occurrences(rows: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows, with their number of occurrences in ``count_col``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_col))


def repeat_rows(rows: DataFrame, count_col: str, shuffle: bool = True) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks, which are distributed across tasks if ``shuffle`` is set.
    """
    count = F.col(count_col)
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), count - 1, F.lit(COPIES_PER_CHUNK).cast("long")
    )
    chunks_df = rows.filter(count > 0).withColumn("_start", F.explode(chunk_starts))
    if shuffle:
        chunks_df = chunks_df.repartition(shuffle_partitions(rows), *chunks_df.columns)
    chunk_size = F.least(count - F.col("_start"), F.lit(COPIES_PER_CHUNK)).cast("int")
    repeated_df = chunks_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    )
    return repeated_df.drop(count_col, "_start", "_copy")
