"""Skew-aware joins between a fact table and a dimension table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from simledger.primitives.rows import all_of, shuffle_partitions
from simledger.sources.scratch import materialize, measured_once

# Fraction of fact rows sampled to detect hot keys. Affects performance only, never results.
KEY_SAMPLE_FRACTION = 0.01

# Duplicate rows compress very well, so broadcasts are limited by row count as well as size.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold`` and the row limit.

    The size is that of the files behind the rows. Spark overestimates the result of a join, so
    materialize one before asking.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes <= threshold
        and _count_in_single_partition(rows) <= MAX_BROADCAST_ROWS
    )


@measured_once
def _count_in_single_partition(rows: DataFrame) -> int:
    return rows.coalesce(1).count()


def broadcast_or_salt(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    traffic: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare both sides of a join to avoid skew, and return them with the join keys.

    A small dimension is broadcast to avoid shuffling the fact table. A large one is salted.
    """
    if fits_broadcast(dim_df):
        return fact_df, F.broadcast(dim_df), list(keys)
    return salt_hot_keys(fact_df, dim_df, keys, traffic)


def salt_hot_keys(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    traffic: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a shuffle join, and return them with the join keys.

    Each hot key is spread over a number of tasks proportional to its frequency, and only the
    dimension rows of hot keys are replicated. Hot keys are detected in ``traffic``, which defaults
    to ``fact_df``. If ``fact_df`` is expensive to compute, pass its upstream source instead.
    """
    hot_keys_df = get_hot_keys(fact_df if traffic is None else traffic, keys)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    replicated_df = _with_salt_counts(dim_df, hot_keys_df).withColumn(
        "_salt", all_salts
    )
    return (
        add_salt(fact_df, hot_keys_df).drop("_salts"),
        replicated_df.drop("_salts"),
        [*keys, "_salt"],
    )


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Apply ``broadcast_or_salt``, then ``join_on``. ``how`` must be inner, left, semi or anti."""
    fact_df, dim_df, keys = broadcast_or_salt(fact_df, dim_df, keys, traffic)
    return join_on(
        fact_df, dim_df, keys, how, where=where, nulls_match=nulls_match
    ).drop("_salt")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys``, optionally with an extra predicate or null-safe key equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in right_aliases.items()]
    condition = all_of(a.eqNullSafe(b) if nulls_match else a == b for a, b in key_pairs)
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def get_hot_keys(traffic: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys too frequent for one shuffle partition, with their salt count in ``_salts``.

    There are never more hot keys than partitions, so the result is safe to broadcast. It is
    memoized across joins that use the same ``traffic`` and keys.
    """
    return _find_hot_keys(traffic, tuple(keys), shuffle_partitions(traffic))


@measured_once
def _find_hot_keys(
    traffic: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    sample_df = (
        traffic.select(*keys).sample(KEY_SAMPLE_FRACTION, 0).groupBy(*keys).count()
    )
    observation = Observation()
    counts_df = materialize(
        sample_df.observe(observation, F.sum("count").alias("rows"))
    )
    key_fraction = F.col("count") / (observation.get.get("rows") or 1)
    num_salts = F.ceil(key_fraction * partitions).cast("int")
    return F.broadcast(
        counts_df.select(*keys, num_salts.alias("_salts")).filter("_salts > 1")
    )


def add_salt(rows: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add each key's salt count as ``_salts``, and a ``_salt`` in the range ``[0, _salts)``."""
    # Salting by partition ID is retry-safe: a retried task assigns its rows the same salts.
    return _with_salt_counts(rows, hot_keys_df).withColumn(
        "_salt", F.spark_partition_id() % F.col("_salts")
    )


def _with_salt_counts(rows: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    joined_df = join_on(
        rows, hot_keys_df, hot_keys_df.drop("_salts").columns, "left", nulls_match=True
    )
    return joined_df.withColumn("_salts", F.coalesce("_salts", F.lit(1)))
