"""Read-only data quality checks of the feeds against the model's constraints and assumptions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.text import canonical_id, cast_id_to_string
from simledger.functions.usage import lowercase_tech
from simledger.model import TABLES, Feeds, ForeignKey, TableSpec
from simledger.operators.duplicates import DUPLICATE_KEY
from simledger.primitives.rows import all_not_null, union_by_name


def _sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def find_primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicate primary key values with their row counts."""
    key = spec.primary_key
    return (
        df.filter(all_not_null(key))
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
        )
    )


def _check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, key: ForeignKey
) -> DataFrame:
    # Pre-aggregate child rows by key so that hot keys do not skew the join.
    child_counts = child_df.groupBy(F.col(key.column).alias("value")).count()
    parent_keys = parent_df.select(
        F.col(key.parent.primary_key).alias("value")
    ).distinct()
    return child_counts.join(parent_keys, "value", "anti").agg(
        F.lit(key.name).alias("constraint_name"),
        _sum_or_zero(F.when(F.isnull("value"), F.col("count"))).alias("null_rows"),
        _sum_or_zero(F.when(F.isnotnull("value"), F.col("count"))).alias("orphan_rows"),
    )


def count_foreign_key_violations(feeds: Feeds) -> DataFrame:
    """Count null-key and orphaned child rows for each declared foreign key."""
    return union_by_name(
        _check_foreign_key(feeds.of(spec), feeds.of(key.parent), key)
        for spec in TABLES
        for key in spec.foreign_keys
    )


def count_not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count nulls in each required column of a table."""
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in spec.required_from_feed),
    )
    return counts.unpivot("total_rows", None, "column_name", "null_rows").select(
        F.lit(spec.name).alias("table_name"), "column_name", "null_rows", "total_rows"
    )


def profile_epoch_units(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Count values in each raw timestamp column by epoch unit, inferred from their magnitude."""
    time_columns = [name for name in raw_df.columns if name.endswith("_dttm")]
    unit_counts = raw_df.groupBy(
        *(clock.epoch_unit(name).alias(name) for name in time_columns)
    ).count()
    return (
        unit_counts.unpivot("count", time_columns, "column_name", "unit")
        .groupBy(F.lit(table_name).alias("table_name"), "column_name", "unit")
        .agg(F.sum("count").alias("row_count"))
    )


def repair_event_times(raw_events: DataFrame, max_delay: timedelta) -> DataFrame:
    """Propose timestamps for raw epochs too small to be nanoseconds, using the inferred unit.

    A repair is ``confirmed`` if the record was loaded within ``max_delay`` after the proposed time.
    """
    epoch = F.col("evt_dttm")
    micros_per_unit = F.coalesce(
        *(
            F.when(F.col("unit") == unit, micros)
            for unit, micros in clock.UNIT_MICROS.items()
        )
    )
    load_delay = clock.ns_to_micros("ld_dttm") - epoch * micros_per_unit
    return (
        raw_events.filter((epoch > 0) & (epoch < clock.UNIT_LIMITS["us"]))
        .withColumn("unit", clock.epoch_unit(epoch))
        .select(
            cast_id_to_string(F.col("sid"), raw_events.schema["sid"].dataType).alias(
                "sid"
            ),
            "mb",
            epoch.alias("raw_epoch"),
            "unit",
            clock.to_timestamp(epoch * micros_per_unit).alias("repaired_dttm"),
            load_delay.between(0, clock.python_time_to_micros(max_delay))
            .eqNullSafe(True)
            .alias("confirmed"),
        )
    )


def count_id_format_mismatches(
    text_events: DataFrame, installs: DataFrame, plans: DataFrame
) -> DataFrame:
    """Count the text feed's ``pid`` and ``sid`` values by match status against the parent keys.

    Each distinct raw value is classified once, regardless of how many rows contain it.
    """
    id_counts = (
        text_events.unpivot([], ["pid", "sid"], "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .withColumn("number", canonical_id(F.col("value")))
        .withColumn("repaired", F.coalesce("number", "value"))
    )
    parent_keys = union_by_name(
        [
            installs.selectExpr("'pid' as column_name", "profile as value"),
            plans.selectExpr("'sid' as column_name", "asset_id as value"),
        ]
    ).distinct()
    exact_lookup = parent_keys.selectExpr("*", "true as exact")
    repaired_lookup = parent_keys.selectExpr(
        "column_name", "value as repaired", "true as repairable"
    )
    status = (
        F.when(F.isnull("value"), "null")
        .when(F.col("exact"), "exact")
        .when(F.isnull("number"), "malformed")
        .when(F.col("repairable"), "repairable")
        .otherwise("unknown")
    )
    return (
        id_counts.join(exact_lookup, ["column_name", "value"], "left")
        .join(repaired_lookup, ["column_name", "repaired"], "left")
        .groupBy("column_name", status.alias("status"))
        .agg(
            F.sum("count").alias("row_count"), F.count("value").alias("distinct_values")
        )
    )


def _aggregate_checks(
    df: DataFrame, checked_count: Column, **failure_counts: Column
) -> DataFrame:
    """Compute all failure counts in a single aggregation and return one row per check."""
    counts = df.agg(
        checked_count.alias("checked_rows"),
        *(v.alias(k) for k, v in failure_counts.items()),
    )
    return counts.unpivot("checked_rows", None, "check_name", "failed_rows")


def _check_events(events: DataFrame, installs: DataFrame) -> DataFrame:
    failure_conditions = {
        "null_pid": F.isnull("pid"),
        "bad_time": F.isnull("evt_us")
        | (F.col("evt_us") < clock.UNIT_LIMITS["us"] // 1000),
        "bad_mb": F.isnull("mb") | F.isnan("mb") | (F.col("mb") < 0),
        "tech_case": F.col("tech") != lowercase_tech(),
        "loaded_early": F.col("ld_us") < F.col("evt_us"),
    }
    counts_by_profile = events.groupBy("pid").agg(
        F.count("*").alias("count"),
        *(F.count_if(v).alias(k) for k, v in failure_conditions.items()),
    )
    profiles = installs.selectExpr("profile as pid", "true as known").distinct()
    return _aggregate_checks(
        counts_by_profile.join(profiles, "pid", "left"),
        _sum_or_zero("count"),
        unknown_pid=_sum_or_zero(
            F.when(F.isnotnull("pid") & F.isnull("known"), F.col("count"))
        ),
        **{name: _sum_or_zero(name) for name in failure_conditions},
    )


def _count_invalid_windows(start_col: str, end_col: str) -> Column:
    return F.count_if(F.isnull(start_col) | (F.col(start_col) > F.col(end_col)))


def build_data_quality_report(feeds: Feeds) -> DataFrame:
    """Run ten data quality checks and report the checked and failed row counts for each."""
    key_counts = feeds.events.groupBy(*DUPLICATE_KEY).count()
    row_count = F.count("*")
    report = union_by_name(
        [
            _aggregate_checks(
                key_counts,
                _sum_or_zero("count"),
                duplicate_event=_sum_or_zero(F.col("count") - 1),
            ),
            _check_events(feeds.events, feeds.installs),
            _aggregate_checks(
                feeds.plans,
                row_count,
                plan_window=_count_invalid_windows("eff_us", "x_us"),
            ),
            _aggregate_checks(
                feeds.installs,
                row_count,
                installation_window=_count_invalid_windows("start_us", "end_us"),
            ),
            _aggregate_checks(
                feeds.rates,
                row_count,
                rate_window=_count_invalid_windows("beg_dttm", "end_dttm"),
            ),
        ]
    )
    passed = (F.col("failed_rows") == 0).alias("passed")
    return report.select("check_name", "checked_rows", "failed_rows", passed)
