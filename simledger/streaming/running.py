"""Helpers for configuring and running streaming queries."""

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from simledger.primitives.rows import SHUFFLE_PARTITIONS

# Use RocksDB because per-record or per-SIM state does not fit on the heap. Explicit session
# settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, max_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query with a disk-backed state store.

    Each batch commits one state store per shuffle partition, so set ``max_partitions`` for small
    aggregations. The query copies the settings at startup, then the session's values are restored.
    """
    with _STREAM_START_LOCK:
        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        if max_partitions and max_partitions < int(spark.conf.get(SHUFFLE_PARTITIONS)):
            settings[SHUFFLE_PARTITIONS] = str(max_partitions)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        _apply_settings(spark, settings)
        try:
            return writer.start()
        finally:
            _apply_settings(spark, original_settings)


def run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, max_partitions: int | None = None
) -> None:
    """Run a streaming query until all currently available files have been processed."""
    start(spark, writer.trigger(availableNow=True), max_partitions).awaitTermination()


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
