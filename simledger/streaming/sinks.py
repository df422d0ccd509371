"""Streaming table sinks with exactly-once semantics.

Spark replays the unfinished batch after a restart. Each table commits its last batch ID atomically
with that batch's rows, which makes writes idempotent.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from simledger.sources.scratch import scratch_scope
from simledger.sources.table import Table
from simledger.sources.warehouse import Warehouse


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return True if the batch has not yet been committed to the table."""
    return table.properties().get("batch_id", -1) < batch_id


def batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` for each batch and checkpoints to the warehouse."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch_df, batch_id)

    checkpoint_path = warehouse.path(f"_progress/{name}")
    return df.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        process_batch
    )


def table_writer(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write: Callable[..., None] = Table.append,
) -> DataStreamWriter:
    """Return a table writer that calls ``write(table, batch_df, batch_id=...)`` once per batch."""
    table = warehouse.table(name)

    def write_if_pending(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            write(table, batch_df, batch_id=batch_id)
        else:
            # An already committed batch must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()

    return batch_writer(df, warehouse, name, write_if_pending)


def upsert_writer(
    aggregated_df: DataFrame, warehouse: Warehouse, name: str, key: Sequence[str]
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting each batch's updated groups."""
    upsert = partial(Table.upsert, key=key)
    return table_writer(aggregated_df, warehouse, name, upsert).outputMode("update")
