"""Anomaly detection for SIMs that may be cloned, stolen or misused.

Each SIM is described by signals for which a high value is suspicious. The baseline is each signal's
median and standard deviation over all SIMs. A SIM's score is its standardized Euclidean distance
from the baseline, counting only the signals that exceed their median.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.functions.usage import is_night_event
from simledger.operators.subscribers import find_attribution_mismatches
from simledger.operators.validity import install_windows
from simledger.primitives.ordering import add_row_numbers
from simledger.primitives.rows import all_not_null, union_by_name

# Smoothing term added to ratio denominators so that a single event can't produce a strong signal.
_DAMPING = 5

SIGNALS = {
    # Misuse: far more traffic than other SIMs, or traffic at night.
    "daily_volume": "log1p(mb / days)",
    "daily_events": "ln(events / days)",
    "night_use": f"night_hours / (hours + {_DAMPING})",
    # Theft: a one-day volume spike relative to the SIM's other days.
    "volume_burst": "nvl(log1p(peak_mb) - log1p(try_divide(mb - peak_mb, days - 1)), 0)",
    # Cloning: multiple cc1 codes within an hour, or usage under a profile installed elsewhere.
    "code_clashes": f"clash_hours / (hours + {_DAMPING})",
    "borrowed_profile": f"borrowed_events / (events + {_DAMPING})",
    # Profile churn: many installations on the same SIM.
    "profile_moves": "ln(greatest(installations, 1))",
}


def _aggregate_sim_usage(events: DataFrame) -> DataFrame:
    """Aggregate usage per SIM, rolling up by hour and day to reduce shuffle volume for hot keys."""
    volume = F.when(
        (F.col("mb") > 0) & (F.col("mb") < float("inf")), F.col("mb")
    ).otherwise(0)
    code_hash = F.when(F.isnotnull("cc1"), F.xxhash64("cc1"))
    hourly_usage = events.groupBy(
        "sid", clock.floor_div("evt_us", clock.HOUR).alias("hour")
    ).agg(
        F.count("*").alias("events"),
        F.sum(volume).alias("mb"),
        F.bool_or(is_night_event()).alias("night"),
        (F.min(code_hash) != F.max(code_hash)).alias("clash"),
    )
    daily_usage = hourly_usage.groupBy("sid", clock.floor_div("hour", 24)).agg(
        F.sum("events").alias("events"),
        F.sum("mb").alias("mb"),
        F.count("*").alias("hours"),
        F.count_if("night").alias("night_hours"),
        F.count_if("clash").alias("clash_hours"),
    )
    return daily_usage.groupBy("sid").agg(
        F.count("*").alias("days"),
        F.max("mb").alias("peak_mb"),
        *(
            F.sum(c).alias(c)
            for c in ("events", "mb", "hours", "night_hours", "clash_hours")
        ),
    )


def compute_sim_signals(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Compute the anomaly signals for every SIM with at least one timestamped event."""
    valid_events = events.filter(all_not_null("sid", "evt_us"))
    mismatches = find_attribution_mismatches(valid_events, installs)
    distinct_installs = (
        install_windows(installs).select("sim", "pid", "since").distinct()
    )
    metrics = union_by_name(
        [
            _aggregate_sim_usage(valid_events),
            mismatches.selectExpr("sid", "event_count as borrowed_events"),
            distinct_installs.selectExpr("sim as sid", "1 as installations"),
        ]
    )
    totals = [
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in metrics.columns if c != "sid"
    ]
    return (
        metrics.groupBy("sid")
        .agg(*totals)
        .filter("events > 0")
        .selectExpr(
            "sid", "events as event_count", *(f"{v} as {k}" for k, v in SIGNALS.items())
        )
    )


def fit_baseline(signals: DataFrame) -> DataFrame:
    """Return each ``signal`` with its median (``centre``) and standard deviation (``spread``)."""
    signal_stats = [
        F.struct(
            F.lit(name).alias("signal"),
            F.percentile_approx(name, 0.5).alias("centre"),
            F.stddev_pop(name).alias("spread"),
        )
        for name in SIGNALS
    ]
    return signals.agg(F.array(*signal_stats).alias("normal")).select(
        F.inline("normal")
    )


def rank_anomalies(baseline: DataFrame, signals: DataFrame) -> DataFrame:
    """Return SIMs with their anomaly ``score``, 1-based ``abnormal_rank`` and ``main_signal``."""
    deviations = {
        signal: F.greatest(
            F.try_divide(F.col(signal) - median, F.lit(stddev)), F.lit(0.0)
        )
        for signal, median, stddev in baseline.collect()
    }
    score = F.round(F.sqrt(sum(value * value for value in deviations.values())), 6)
    top_signal = F.greatest(
        *(
            F.struct(v.alias("excess"), F.lit(k).alias("signal"))
            for k, v in deviations.items()
        )
    )
    scored = signals.select(
        "sid",
        score.alias("score"),
        F.when(score > 0, top_signal["signal"]).alias("main_signal"),
        "event_count",
        *SIGNALS,
    )
    return add_row_numbers(scored, [F.desc("score"), F.asc("sid")], "abnormal_rank")
