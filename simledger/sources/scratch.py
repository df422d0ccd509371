"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from simledger.session import setting
from simledger.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _run_folder(spark: SparkSession, parent: str) -> str:
    return files.TemporaryFolder(spark, parent).path


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the application or enclosing ``scratch_scope`` ends."""
    return f"{_scope_folder.get() or _run_folder(spark, get_checkpoint_folder(spark))}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Intended for long-running jobs."""
    with files.TemporaryFolder(spark, get_checkpoint_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, have Spark delete a scratch table's shuffle files once it is written.

    Otherwise, shuffle files from all steps accumulate until the JVM runs garbage collection.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Like ``checkpoint()``, this truncates the lineage. Parquet also allows column pruning and
    provides the size statistics that determine whether the result can be broadcast.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal_path(path))


def measured_once(measure: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a function of a DataFrame for the lifetime of that DataFrame object.

    A result may be a scratch table, so results are cached separately for each ``scratch_scope``.
    """
    results_by_df: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()

    @wraps(measure)
    def wrapper(rows: DataFrame, *args: Hashable) -> Result:
        results = results_by_df.setdefault(rows, {})
        cache_key = (_scope_folder.get(), *args)
        if cache_key not in results:
            results[cache_key] = measure(rows, *args)
        return results[cache_key]

    return wrapper
