"""Tests that compare models with simple baselines on held-out data and check for target leakage."""

import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from simledger.models import segments, silence
from simledger.plans import predictions
from simledger.sources.stage import Stage
from tests.compare import assert_tables_equal, run_reference_query
from tests.stages import HOUR, day, make_event, make_install

APRIL = day(92)


@pytest.fixture(scope="module")
def sample_events(sample_stage):
    return pq.read_table(f"{sample_stage}/usage_events.parquet").to_pylist()


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def test_forecast_is_competitive_with_weekday_mean_baseline(spark, sample_stage):
    totals_sql = """
        SELECT lower(tech) AS tech, evt_dttm::DATE AS event_date, sum(mb) AS mb
        FROM usage WHERE evt_dttm >= '2024-03-20' AND evt_dttm < '2024-05-01' GROUP BY ALL"""
    daily_mb = {
        (r["tech"], r["event_date"]): r["mb"]
        for r in run_reference_query(sample_stage, totals_sql).to_pylist()
    }
    rows = predictions.forecast_daily_usage(spark, sample_stage).collect()
    forecast_start = min(row.event_date for row in rows)

    def predict_baseline(row):
        same_weekday_dates = (
            d
            for tech, d in daily_mb
            if tech == row.tech and d.weekday() == row.event_date.weekday()
        )
        return (
            sum(daily_mb[row.tech, d] for d in same_weekday_dates if d < forecast_start)
            / 4
        )

    assert len({(row.tech, row.event_date) for row in rows}) == len(rows) == 56
    assert [row.actual_mb for row in rows] == pytest.approx(
        [daily_mb.get(row[:2], 0) for row in rows]
    )
    total_abs_error = sum(abs(row.forecast_mb - row.actual_mb) for row in rows)
    assert total_abs_error <= 1.1 * sum(
        abs(predict_baseline(row) - row.actual_mb) for row in rows
    )


def test_forecast_has_no_target_leakage(spark, sample_stage, sample_events, make_stage):
    train_stage = make_stage(
        usage_events=[e for e in sample_events if (e["evt_dttm"] or 0) < day(108)]
    )
    stages = train_stage, sample_stage
    assert_tables_equal(
        *(
            predictions.forecast_daily_usage(spark, stage).drop("actual_mb")
            for stage in stages
        )
    )


def find_lowest_kmeans_cost(points: np.ndarray) -> float:
    """Return the lowest within-cluster sum of squares over 50 randomly initialized k-means runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(50):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segments_have_low_kmeans_cost_and_match_saved_model(
    spark, sample_stage, warehouse
):
    result_df = predictions.segment_sims(spark, sample_stage, warehouse.folder)
    features_sql = """
        SELECT sid, count(*) AS event_count, avg(mb) AS mean_mb,
               count(*) FILTER (lower(tech) IN ('2g', '3g')) / count(*) AS legacy_share,
               count(*) FILTER (hour(evt_dttm) < 6) / count(*) AS night_share
        FROM usage WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL AND mb > 0 GROUP BY sid"""
    assert_tables_equal(
        result_df.drop("segment"), run_reference_query(sample_stage, features_sql)
    )

    sims_pdf = result_df.toArrow().to_pandas()
    points = np.log(sims_pdf[["event_count", "mean_mb"]]).join(
        sims_pdf[["legacy_share", "night_share"]]
    )
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(sims_pdf.segment).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == sims_pdf.segment).mean() >= 0.97
    assert squared_distances[
        sims_pdf.index, sims_pdf.segment
    ].sum() <= 1.1 * find_lowest_kmeans_cost(points.to_numpy())

    saved_model = warehouse.load_model("sim_segments")
    assert_tables_equal(
        segments.assign_segments(saved_model, result_df.drop("segment")), result_df
    )


def test_segments_do_not_depend_on_partitioning(spark, scaled_out, sample_stage):
    assert_tables_equal(
        *(
            predictions.segment_sims(session, sample_stage)
            for session in (spark, scaled_out)
        )
    )


def test_inactivity_risk_is_competitive_with_recency_baseline(
    spark, sample_stage, warehouse
):
    result_df = predictions.predict_silent_sims(spark, sample_stage, warehouse.folder)
    labels_sql = """
        SELECT sid, count(*) FILTER (month(evt_dttm) = 3) AS march_events,
               max(evt_dttm) < '2024-04-01' AS went_silent,
               -epoch_us(max(evt_dttm) FILTER (month(evt_dttm) = 3)) AS idle
        FROM usage WHERE sid IS NOT NULL AND evt_dttm >= '2024-03-01' AND evt_dttm < '2024-05-01'
        GROUP BY sid HAVING march_events > 0"""
    ground_truth = run_reference_query(sample_stage, labels_sql)
    assert_tables_equal(result_df.drop("risk"), ground_truth.drop_columns("idle"))

    sims_pdf = result_df.toArrow().to_pandas().merge(ground_truth.to_pandas())
    roc_auc = compute_roc_auc(sims_pdf.risk, sims_pdf.went_silent)
    assert (
        sims_pdf.risk.between(0, 1).all()
        and roc_auc >= compute_roc_auc(sims_pdf.idle, sims_pdf.went_silent) - 0.03
    )
    assert warehouse.table(
        "silence_risk_report"
    ).read().first().roc_auc == pytest.approx(roc_auc)

    march_df = silence.compute_monthly_activity(
        Stage(spark, sample_stage).events()
    ).where("month = '2024-03-01'")
    rescored_df = silence.score_inactivity(
        warehouse.load_model("silence_risk"), march_df
    )
    assert_tables_equal(
        rescored_df.select("sid", "risk"), result_df.select("sid", "risk")
    )


def test_inactivity_risk_has_no_target_leakage(
    spark, sample_stage, sample_events, make_stage
):
    train_stage = make_stage(
        usage_events=[e for e in sample_events if (e["evt_dttm"] or 0) < APRIL]
    )
    stages = train_stage, sample_stage
    assert_tables_equal(
        *(
            predictions.predict_silent_sims(spark, stage).drop("went_silent")
            for stage in stages
        )
    )


def test_tech_imputation_outperforms_per_sim_mode_baseline(
    spark, sample_stage, warehouse
):
    labelled_cte = """
        WITH labelled AS (
            SELECT *, nullif(regexp_extract(lower(tech), '^ *([2-5]g) *$', 1), '') AS known_tech,
                   coalesce(known_tech IS NOT NULL AND evt_dttm < '2024-04-01', false) AS teaches
            FROM usage)"""
    scoring_sql = "SELECT sid, evt_dttm, mb, known_tech FROM labelled WHERE NOT teaches"
    baseline_sql = """
        SELECT avg((known_tech = coalesce(
                   favourite, (SELECT mode(known_tech) FROM labelled WHERE teaches)))::INT)
        FROM labelled LEFT JOIN (SELECT sid, mode(known_tech) AS favourite
                                 FROM labelled WHERE teaches GROUP BY sid) USING (sid)
        WHERE NOT teaches"""
    result_df = predictions.impute_missing_tech(spark, sample_stage, warehouse.folder)
    assert_tables_equal(
        result_df.drop("predicted_tech"),
        run_reference_query(sample_stage, labelled_cte + scoring_sql),
    )

    result_pdf = result_df.toArrow().to_pandas()
    accuracy = (
        result_pdf.known_tech == result_pdf.predicted_tech
    ).sum() / result_pdf.known_tech.count()
    assert set(result_pdf.predicted_tech) == {"2g", "3g", "4g", "5g"}
    assert (
        accuracy
        > run_reference_query(sample_stage, labelled_cte + baseline_sql)[0][0].as_py()
    )
    assert warehouse.table(
        "imputed_tech_report"
    ).read().first().accuracy == pytest.approx(accuracy)


def test_tech_imputation_has_no_target_leakage(
    spark, sample_stage, sample_events, make_stage
):
    masked_events = [
        e | {"tech": None} if (e["evt_dttm"] or 0) >= APRIL else e
        for e in sample_events
    ]
    stages = make_stage(usage_events=masked_events), sample_stage
    assert_tables_equal(
        *(
            predictions.impute_missing_tech(spark, stage).drop("known_tech")
            for stage in stages
        )
    )


def test_injected_anomalies_rank_first_with_expected_signals(spark, make_stage):
    rng = random.Random(0)

    def generate_monthly_events(sid, hour=12, pid=None, **fields):
        days = rng.sample(range(2, 31), rng.randint(15, 25))
        fields = {"cc1": "801"} | fields
        timestamps = (day(n) + hour * HOUR for n in days)
        return [
            make_event(ts, rng.uniform(1, sid), sid, pid or sid, **fields)
            for ts in timestamps
        ]

    # The four anomalous SIMs are synthetic test data.
    normal_events = [
        row
        for sid in range(1, 201)
        for row in generate_monthly_events(sid) * (1 + sid % 3)
    ]
    anomalous_events = [
        *(
            row | {"cc1": code}
            for row in generate_monthly_events(201)
            for code in ("801", "850")
        ),
        *generate_monthly_events(202, hour=3),
        *generate_monthly_events(203, pid=5),
        *generate_monthly_events(204),
        make_event(day(20) + 12 * HOUR, 1e6, 204, 204),
    ]
    stage = make_stage(
        usage_events=normal_events + anomalous_events,
        profile_installation=[make_install(sid, sid) for sid in range(1, 205)],
    )
    ranked_sims = sorted(predictions.score_abnormal_sims(spark, stage).collect())
    assert [row.abnormal_rank for row in ranked_sims] == list(range(1, 205))
    assert {row.sid: row.main_signal for row in ranked_sims[:4]} == {
        "201": "code_clashes",
        "202": "night_use",
        "203": "borrowed_profile",
        "204": "volume_burst",
    }


@pytest.mark.parametrize(
    ("job", "valid"),
    [
        (predictions.forecast_daily_usage, "forecast_mb between 0 and 1e300"),
        (predictions.segment_sims, "segment between 0 and 3"),
        (predictions.predict_silent_sims, "risk between 0 and 1"),
        (predictions.impute_missing_tech, "predicted_tech in ('2g', '3g', '4g', '5g')"),
        (predictions.score_abnormal_sims, "score between 0 and 1e300"),
    ],
)
def test_models_handle_edge_case_and_minimal_inputs(
    spark, tangled_stage_with_nan, make_stage, job, valid
):
    for stage in (
        tangled_stage_with_nan,
        make_stage(usage_events=[make_event(day(70))]),
    ):
        assert {row[0] for row in job(spark, stage).selectExpr(valid).collect()} == {
            True
        }
    assert all(row[0] for row in job(spark, make_stage()).selectExpr(valid).collect())
