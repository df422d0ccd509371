"""Segment SIMs by usage behaviour, using k-means on four standardised features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.functions.usage import LEGACY_TECHS, is_night_event, lowercase_tech
from simledger.models.training import training_set
from simledger.primitives.concurrency import parallel_map
from simledger.primitives.rows import all_not_null

_FEATURES = ("log_events", "log_mean_mb", "legacy_share", "night_share")

# k-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
N_INITIALIZATIONS = 4


def compute_sim_features(events: DataFrame) -> DataFrame:
    """Compute each SIM's event count, mean volume, and legacy and night-time event shares.

    Only events with a positive, finite volume are included.
    """
    has_valid_volume = (F.col("mb") > 0) & (F.col("mb") < float("inf"))
    return (
        events.filter(all_not_null("sid", "evt_us") & has_valid_volume)
        .groupBy("sid")
        .agg(
            F.count("*").alias("event_count"),
            F.avg("mb").alias("mean_mb"),
            (F.count_if(lowercase_tech().isin(*LEGACY_TECHS)) / F.count("*")).alias(
                "legacy_share"
            ),
            (F.count_if(is_night_event()) / F.count("*")).alias("night_share"),
        )
    )


def _with_features(sim_features: DataFrame) -> DataFrame:
    return sim_features.withColumns(
        {"log_events": F.log("event_count"), "log_mean_mb": F.log("mean_mb")}
    )


def fit_segments(
    sim_features: DataFrame, num_segments: int, seed: int
) -> PipelineModel:
    """Fit the scaler and k-means model. Requires at least two SIMs with different features."""
    features = _with_features(sim_features)
    scaling_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_FEATURES), outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(features)

    with training_set(
        scaling_model.transform(features), ["sid"], ["features"]
    ) as training_df:

        def fit_kmeans(run_index: int) -> KMeansModel:
            kmeans = KMeans(
                k=num_segments, predictionCol="segment", maxIter=100, tol=0.005
            )
            return kmeans.setSeed(seed * N_INITIALIZATIONS + run_index).fit(training_df)

        candidates = parallel_map(
            sim_features.sparkSession, fit_kmeans, range(N_INITIALIZATIONS)
        )
    best_model = min(candidates, key=lambda model: round(model.summary.trainingCost, 6))
    return PipelineModel([*scaling_model.stages, best_model])


def assign_segments(model: PipelineModel, sim_features: DataFrame) -> DataFrame:
    """Assign each SIM, including unseen ones, to the ``segment`` with the nearest centroid."""
    return model.transform(_with_features(sim_features)).select(
        *sim_features.columns, "segment"
    )
