"""Helpers for comparing Spark results against DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from simledger.catalog import Job, get_reference_sql, prepend_shared_ctes
from tests.stages import FEED_SCHEMAS


def run_sql(stage: str | Path, sql: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against a stage's raw feeds."""
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for feed in FEED_SCHEMAS:
            # Use a table, not a view: Parquet statistics omit NaN, so DuckDB would prune such rows.
            connection.from_arrow(pq.read_table(f"{stage}/{feed}.parquet")).create(feed)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(stage: str | Path, query: str) -> pa.Table:
    """Run a query that may reference the library's shared CTEs."""
    return run_sql(stage, prepend_shared_ctes(query))


def run_job_sql(stage: str | Path, job: Job) -> pa.Table:
    """Run a job's reference SQL and return the result."""
    return run_sql(stage, get_reference_sql(job))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by float columns last and at reduced precision, so the order tolerates rounding."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = table.drop_columns(float_columns)
    for name in float_columns:
        keys = keys.append_column(name, pc.cast(table[name], pa.float32(), safe=False))
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float summation error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for field in expected.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
