"""Jobs that train models on usage data. Each saves its model and any evaluation metrics."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.models import anomalies, forecast, imputation, segments, silence
from simledger.plans.defaults import FINAL_MONTH, PERIOD_START, PERIOD_END
from simledger.sources.detect import open_source
from simledger.sources.scratch import materialize
from simledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _publish_report(warehouse: Warehouse, name: str, report: DataFrame) -> None:
    log.info("%s: %s", name, warehouse.publish(name, report).first().asDict())


def forecast_daily_usage(
    spark: SparkSession,
    folder: str,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast usage per technology for the period's last ``horizon_days``, alongside actuals."""
    events = open_source(spark, folder).events_on(first, last)
    series = forecast.daily_usage_by_tech(events, first, last)
    return forecast.forecast(series, last - timedelta(days=horizon_days))


def segment_sims(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    k: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster SIMs into ``k`` behavioural segments, and save the model for scoring new SIMs."""
    features = materialize(
        segments.compute_sim_features(open_source(spark, folder).events())
    )
    if features.drop("sid").distinct().count() < 2:
        log.warning("there are no two different SIMs, so no model is learned")
        return features.withColumn("segment", F.lit(0))
    model = segments.fit_segments(features, k, seed)
    Warehouse(spark, target).save_model("sim_segments", model)
    return segments.assign_segments(model, features)


def predict_silent_sims(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    month: date = date(2024, 3, 1),
    learn_from: date = date(2000, 1, 1),
) -> DataFrame:
    """Predict which SIMs active in ``month`` are inactive the next month, alongside actuals.

    Trains on all earlier months starting at ``learn_from``. The default excludes only timestamps
    sent in the wrong epoch unit, which parse as dates in 1970.
    """
    warehouse = Warehouse(spark, target)
    month = month.replace(day=1)
    activity = materialize(
        silence.compute_monthly_activity(open_source(spark, folder).events())
    )
    model = silence.fit_inactivity_model(
        activity.filter(F.col("month") >= learn_from), month
    )
    warehouse.save_model("silence_risk", model)
    scored = silence.score_inactivity(model, activity.filter(F.col("month") == month))
    _publish_report(warehouse, "silence_risk_report", silence.inactivity_report(scored))
    event_count = F.col("events").alias(f"{month:%B}_events".lower())
    return scored.select("sid", event_count, "went_silent", "risk")


def impute_missing_tech(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    hold_out_from: date = FINAL_MONTH,
) -> DataFrame:
    """Impute missing technology values, and evaluate accuracy on held-out events."""
    warehouse = Warehouse(spark, target)
    events = imputation.with_known_tech(open_source(spark, folder).events())
    before_holdout = F.col("evt_us") < clock.python_time_to_micros(hold_out_from)
    is_training = (F.isnotnull("known_tech") & before_holdout).eqNullSafe(True)
    fitted_counts = imputation.fit_tech_counts(events.filter(is_training))
    counts = warehouse.publish("models/tech_counts", fitted_counts)
    predictions = imputation.predict_tech(counts, events.filter(~is_training)).select(
        "sid", "evt_dttm", "mb", "known_tech", "predicted_tech"
    )
    published = warehouse.publish("imputed_tech", predictions)
    _publish_report(
        warehouse, "imputed_tech_report", imputation.accuracy_report(published)
    )
    return published


def score_abnormal_sims(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Fit a baseline and rank SIMs by anomaly score to find possible cloning, theft or misuse."""
    source = open_source(spark, folder)
    signals = materialize(
        anomalies.compute_sim_signals(source.events(), source.installs())
    )
    baseline = Warehouse(spark, target).publish(
        "models/normal_sim", anomalies.fit_baseline(signals)
    )
    return anomalies.rank_anomalies(baseline, signals)
