"""Referential integrity checks that determine which rows can be published."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.model import TableSpec
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import all_not_null, union_by_name
from simledger.sources.scratch import materialize

# Respectively: a required id is null; the input has no parent row; no parent row passed validation.
REJECTED = "rejected"
ORPHAN = "orphan"
CASCADED = "cascaded"

TableProvider = Callable[[TableSpec], DataFrame]


def add_rejection_reason(
    df: DataFrame,
    spec: TableSpec,
    get_input_rows: TableProvider,
    get_valid_rows: TableProvider,
) -> DataFrame:
    """Add a rejection ``reason``, null for valid rows. Null foreign keys skip the parent check.

    ``get_input_rows`` and ``get_valid_rows`` return a parent table before and after validation.
    """
    df = df.withColumn(
        "reason", F.when(~all_not_null(*spec.required_from_feed), REJECTED)
    )
    for fk in spec.foreign_keys:
        parent_id = F.col(fk.parent.primary_key).alias(fk.column)
        parent_dfs = [
            get_input_rows(fk.parent).select(
                parent_id, F.lit(False).alias("parent_kept")
            ),
            get_valid_rows(fk.parent).select(
                parent_id, F.lit(True).alias("parent_kept")
            ),
        ]
        parents = (
            union_by_name(parent_dfs)
            .groupBy(fk.column)
            .agg(F.max("parent_kept").alias("parent_kept"))
        )
        violation = F.when(F.isnull("parent_kept"), ORPHAN).when(
            ~F.col("parent_kept"), CASCADED
        )
        df = (
            lookup_join(df, materialize(parents), [fk.column], "left")
            .withColumn(
                "reason",
                F.coalesce("reason", F.when(all_not_null(fk.column), violation)),
            )
            .drop("parent_kept")
        )
    return df


def count_load_outcomes(
    spec: TableSpec, valid_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Return a single row with a table's input row counts by load outcome."""
    reason = F.col("reason")
    return union_by_name([valid_df.select(), quarantine_df.select("reason")]).agg(
        F.lit(spec.name).alias("table_name"),
        F.count("*").alias("input_rows"),
        *(
            F.count_if(reason == code).alias(f"{code}_rows")
            for code in (REJECTED, ORPHAN, CASCADED)
        ),
        F.count_if(reason.isNull()).alias("kept_rows"),
    )
