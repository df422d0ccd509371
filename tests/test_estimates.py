"""Tests that approximate aggregates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pyarrow.compute as pc
import pytest

from simledger.model import TABLES
from simledger.plans import estimates
from tests.compare import run_reference_query


@pytest.fixture(params=["sample_stage", "tangled_stage_with_nan", "empty_stage"])
def stage(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_active_sims_within_tolerance(spark, stage):
    exact_sql = """
        SELECT grain, date_trunc(grain, evt_dttm)::DATE, count(*), count(DISTINCT sid)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM usage)
        WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL GROUP BY ALL"""
    exact_rows = sorted(
        tuple(row.values()) for row in run_reference_query(stage, exact_sql).to_pylist()
    )
    estimated_rows = sorted(estimates.approx_active_sims(spark, stage).collect())
    assert estimated_rows == [
        (*fields, approx_count(sim_count)) for *fields, sim_count in exact_rows
    ]


def test_approx_mb_quantiles_within_tolerance(spark, stage):
    exact_sql = """
        SELECT date_trunc('month', evt_dttm)::DATE AS month, lower(tech) AS tech,
               list(mb ORDER BY mb) AS sizes
        FROM usage WHERE NOT isnan(mb) GROUP BY ALL"""
    volumes_by_group = {
        (r["month"], r["tech"]): r["sizes"]
        for r in run_reference_query(stage, exact_sql).to_pylist()
    }
    for row in estimates.approx_mb_quantiles(spark, stage).collect():
        volumes = volumes_by_group.pop((row.month, row.tech))
        assert (row.event_count, row.min_mb, row.max_mb) == (
            len(volumes),
            volumes[0],
            volumes[-1],
        )
        tolerance = 0.002 * len(volumes) + 1
        for quantile, value in {
            0.5: row.p50_mb,
            0.9: row.p90_mb,
            0.99: row.p99_mb,
        }.items():
            min_rank = bisect_left(volumes, value) + 1
            max_rank = bisect_right(volumes, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(volumes)
                <= max_rank + tolerance
            )
    assert not volumes_by_group


def test_approx_column_profile_within_tolerance(spark, stage):
    expected = []
    for spec in TABLES:
        raw_table = run_reference_query(stage, f"FROM {spec.name}")
        for name, values in zip(raw_table.column_names, raw_table.columns):
            distinct_count = approx_count(pc.count_distinct(values).as_py())
            expected.append(
                (spec.name, name, len(values), values.null_count, distinct_count)
            )
    assert sorted(estimates.approx_column_profile(spark, stage).collect()) == sorted(
        expected
    )
