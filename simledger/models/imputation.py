"""Impute the network technology of events where it is missing or invalid.

The model is a table of counts at several levels of granularity. Each level's counts are smoothed
towards the previous level's estimate, so a SIM with enough history is predicted from its own events
while a new SIM backs off to the estimate for its source and record size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions.usage import TECHS
from simledger.primitives.lookup import lookup_join

# From the most general to the most specific.
LEVELS = {
    "overall": (),
    "context": ("src_nm", "size_band"),
    "sim": ("sid",),
    "sim_source": ("sid", "src_nm"),
}
_PREDICTORS = ("sid", "src_nm", "size_band")

# Weight of the previous level's estimate, as a pseudo-count of events.
SMOOTHING = 2.0


def with_known_tech(events: DataFrame) -> DataFrame:
    """Add ``known_tech``: the trimmed, lowercase ``tech`` if it is recognised, otherwise null."""
    normalized_tech = F.lower(F.trim("tech"))
    return events.withColumn(
        "known_tech", F.when(normalized_tech.isin(*TECHS), normalized_tech)
    )


def _with_size_band(events: DataFrame) -> DataFrame:
    return events.withColumn("size_band", F.rint(F.log2("mb")))


def _grouping_id(group_cols: tuple[str, ...]) -> int:
    """Return the ``grouping_id`` of the grouping set ``group_cols``."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(_PREDICTORS))
        if name not in group_cols
    )


def fit_tech_counts(training: DataFrame) -> DataFrame:
    """Count events per ``known_tech`` at every level, in columns named like ``events_3g``."""
    tech_by_col = {f"events_{tech}": tech for tech in TECHS}
    base_counts = (
        _with_size_band(training)
        .groupBy(*_PREDICTORS)
        .agg(
            *(
                F.count_if(F.col("known_tech") == tech).alias(n)
                for n, tech in tech_by_col.items()
            )
        )
    )
    level = F.coalesce(
        *(
            F.when(F.grouping_id() == _grouping_id(cols), name)
            for name, cols in LEVELS.items()
        )
    )
    counts = base_counts.groupingSets(list(LEVELS.values()), *_PREDICTORS).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in tech_by_col)
    )
    # Events with a null SIM id are unrelated, so exclude them from the per-SIM levels.
    return counts.filter(F.isnotnull("sid") | ~F.col("level").startswith("sim"))


def predict_tech(counts: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``predicted_tech``, without using the events' own ``tech`` column."""
    count_cols = [f"events_{tech}" for tech in TECHS]
    overall = counts.filter(F.col("level") == "overall").select(
        *count_cols
    ).first() or [1] * len(TECHS)
    df = _with_size_band(events).withColumns(
        {
            f"p_{tech}": F.lit(count / sum(overall))
            for tech, count in zip(TECHS, overall)
        }
    )
    base_df = df
    for level, join_keys in list(LEVELS.items())[1:]:
        level_counts = counts.filter(F.col("level") == level).select(
            *join_keys, *count_cols
        )
        df = lookup_join(
            df, level_counts, join_keys, "left", nulls_match=True, traffic=base_df
        )
        total = sum(map(F.col, count_cols), F.lit(SMOOTHING))
        df = df.withColumns(
            {f"p_{tech}": _smoothed_probability(tech, total) for tech in TECHS}
        ).drop(*count_cols)
    max_prob = F.greatest(*(f"p_{tech}" for tech in TECHS))
    prediction = F.coalesce(
        *(F.when(F.col(f"p_{tech}") == max_prob, tech) for tech in TECHS)
    )
    return df.select(*events.columns, prediction.alias("predicted_tech"))


def _smoothed_probability(tech: str, total: Column) -> Column:
    prior = F.col(f"p_{tech}")
    return F.coalesce((F.col(f"events_{tech}") + SMOOTHING * prior) / total, prior)


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return the count and accuracy of predictions that have a ``known_tech`` label."""
    is_correct = (F.col("predicted_tech") == F.col("known_tech")).cast("double")
    return predictions.agg(
        F.count(is_correct).alias("held_out_events"),
        F.avg(is_correct).alias("accuracy"),
    )
