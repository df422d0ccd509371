"""Prepare training data for MLlib's iterative estimators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from simledger.primitives.rows import cached

ROWS_PER_PARTITION = 100_000


@contextmanager
def training_set(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame of ``columns``, deterministically partitioned and sorted by ``key``.

    MLlib generates random numbers per partition, so a deterministic layout is needed for a seed to
    give the same model regardless of the cluster or input file layout.
    """
    num_partitions = rows.count() // ROWS_PER_PARTITION + 1
    partitioned = rows.repartition(num_partitions, *key).sortWithinPartitions(*key)
    with cached(partitioned.select(*columns)) as training_df:
        yield training_df
