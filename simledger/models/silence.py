"""Predict the risk that a SIM which is active in one month uses no data in the next.

Every earlier month provides training examples: the features describe a SIM's activity in that
month, and the label is whether it was inactive in the following month.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions import clock
from simledger.models.training import training_set
from simledger.primitives.rows import all_not_null, union_by_name

_FEATURES = {
    "idle": "sqrt(idle_days)",
    "activity": "ln(active_days)",
    "late_activity": "log1p(late_days)",
    # Expected active days in the trailing idle period, given the SIM's earlier activity rate.
    "missed_days": "log1p(idle_days * active_days / (32 - idle_days))",
}

# Two low-weight synthetic examples keep the fit well-defined when history is short or no SIM has
# become inactive yet.
_PRIOR_SQL = """
    select * from values ('', 0.0d, 0.0d, 1, 1, 0.1d), ('', 1.0d, 28.0d, 1, 0, 0.1d)
    as prior(sid, label, idle_days, active_days, late_days, weight)
"""


def compute_monthly_activity(events: DataFrame) -> DataFrame:
    """Compute activity metrics and the ``went_silent`` label per SIM and active month."""
    month_end = clock.start_of_day_micros(F.add_months("month", 1))
    next_active_month = F.lead("month").over(Window.partitionBy("sid").orderBy("month"))
    day_of_month = F.dayofmonth(clock.utc_date("evt_us"))
    return (
        events.filter(all_not_null("sid", "evt_us"))
        .groupBy("sid", clock.utc_month("evt_us").alias("month"))
        .agg(
            F.count("*").alias("events"),
            F.max("evt_us").alias("last_us"),
            # Bitmask of the days of the month on which the SIM was active.
            F.bit_or(F.call_function("shiftleft", F.lit(1), day_of_month - 1)).alias(
                "days"
            ),
        )
        .select(
            "sid",
            "month",
            "events",
            ((month_end - F.col("last_us")) / clock.DAY).alias("idle_days"),
            F.bit_count("days").alias("active_days"),
            F.expr(
                "bit_count(shiftright(days, day(last_day(month)) - 10)) as late_days"
            ),
            (~next_active_month.eqNullSafe(F.add_months("month", 1))).alias(
                "went_silent"
            ),
        )
    )


def _with_features(activity: DataFrame) -> DataFrame:
    return activity.withColumns(
        {name: F.expr(formula) for name, formula in _FEATURES.items()}
    )


def fit_inactivity_model(activity: DataFrame, month: date) -> PipelineModel:
    """Fit a logistic regression on months before ``month``. Labels use no data after ``month``."""
    is_training_month = F.col("month") < month
    history = activity.filter(is_training_month).selectExpr(
        "*", "double(went_silent) as label", "1d as weight"
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    features = assembler.transform(
        _with_features(union_by_name([history, activity.sparkSession.sql(_PRIOR_SQL)]))
    )
    with training_set(
        features, ["sid", "month", "label"], ["features", "label", "weight"]
    ) as training_df:
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.01, maxIter=50, tol=1e-4
        )
        return PipelineModel([assembler, estimator.fit(training_df)])


def score_inactivity(model: PipelineModel, activity: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of inactivity in the following month."""
    lr_model = model.stages[-1]
    weighted_features = zip(
        lr_model.coefficients.toArray().tolist(), _FEATURES.values()
    )
    terms = (weight * F.expr(formula) for weight, formula in weighted_features)
    return activity.withColumn(
        "risk", 1 / (1 + F.exp(-sum(terms, F.lit(lr_model.intercept))))
    )


def inactivity_report(scored: DataFrame) -> DataFrame:
    """Return the SIM count per class, and the ROC AUC if both classes are present."""
    labelled = scored.selectExpr("risk", "double(went_silent) as label")
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", numBins=0
    ).evaluate(labelled)
    counts = scored.agg(
        F.count_if("went_silent").alias("silent_sims"),
        F.count_if(~F.col("went_silent")).alias("active_sims"),
    )
    return counts.withColumn("roc_auc", F.when(F.least(*counts.columns) > 0, roc_auc))
