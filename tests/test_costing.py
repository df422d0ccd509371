"""Tests for the default and strict rating rules, and reconciliation between cost reports."""

from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F

from simledger.operators.rating import aggregate_profile_charges
from simledger.plans import billing, costing
from simledger.sources.stage import Stage
from tests.compare import assert_tables_equal, run_reference_query
from tests.stages import (
    DAY,
    day,
    make_event,
    make_install,
    make_plan,
    rate,
    generate_edge_case_feeds,
)


@pytest.fixture
def priced_stage(make_stage):
    def build_stage(events, plans, rates, installs=(make_install(),)):
        return make_stage(
            usage_events=events,
            profile_installation=list(installs),
            sim_card_plan_history=plans,
            rate_card=rates,
        )

    return build_stage


def get_strict_rates_by_volume(spark, stage, **options):
    """Return each event's strict rate, keyed by volume (unique per event in these tests)."""
    return {
        row.mb: row.rt_amt
        for row in billing.rated_usage_strict(spark, stage, **options).collect()
    }


def test_event_at_plan_boundary_is_charged_twice_unless_strict(spark, priced_stage):
    plans = [make_plan(1, 1, 10), make_plan(2, 10, 20)]
    rates = [rate(1, 0.1), rate(2, 0.2)]
    stage = priced_stage([make_event(day(10), 10.0)], plans, rates)
    assert costing.total_cost(spark, stage).first().total_cost == pytest.approx(3.0)
    assert get_strict_rates_by_volume(spark, stage) == {10.0: 0.2}


def test_open_ended_plan_is_not_charged_unless_strict(spark, priced_stage):
    stage = priced_stage([make_event()], [make_plan()], [rate()])
    assert costing.total_cost(spark, stage).collect() == [(None,)]
    assert [row.reason for row in costing.uncosted_events(spark, stage).collect()] == [
        "no_plan"
    ]
    assert get_strict_rates_by_volume(spark, stage) == {1.0: 0.1}


def test_breakdown_counts_rate_matches_and_sorts_by_cost_descending(
    spark, priced_stage
):
    rates = [
        rate(1, 0.25),
        rate(1, 0.5),
        rate(1, None, curr_cd="GBP"),
        rate(1, 1.0, curr_cd="USD"),
    ]
    stage = priced_stage([make_event(mb=10.0, tech="3G")], [make_plan(until=20)], rates)
    assert costing.cost_breakdown(spark, stage).collect() == [
        ("USD", "3G", 1, 10.0, 10.0),
        ("EUR", "3G", 2, 20.0, 7.5),
        ("GBP", "3G", 1, 10.0, None),
    ]


def test_best_matching_rate_applies_through_its_end_date(spark, priced_stage):
    tech_specific_rate = rate(1, 0.1, until=10, tech_cd="3G", prio_nbr=1)
    rates = [tech_specific_rate, rate(1, 0.5, prio_nbr=9), rate(1, 0.0)]
    events = [
        make_event(day(10) + DAY - 1, 1.0, tech="3g"),
        make_event(day(11), 2.0, tech="3g"),
        make_event(day(10), 3.0, tech=" 3g"),
        make_event(day(10), 4.0),
    ]
    stage = priced_stage(events, [make_plan()], rates)
    assert get_strict_rates_by_volume(spark, stage) == {
        1.0: 0.1,
        2.0: 0.5,
        3.0: 0.5,
        4.0: 0.5,
    }
    assert set(
        get_strict_rates_by_volume(spark, stage, lowest_priority_wins=False).values()
    ) == {0.5}


def test_sim_with_many_profiles_and_plans_avoids_join_explosion(spark, priced_stage):
    profile_ids = range(1, 1001)
    stage = priced_stage(
        [make_event(day(n) + 1000, pid=n) for n in profile_ids],
        [make_plan(1, n, n + 1) for n in profile_ids],
        [rate()],
        [make_install(pid=n) for n in profile_ids],
    )
    feeds = Stage(spark, stage).feeds()
    assert aggregate_profile_charges(feeds).count() == len(profile_ids)


def test_audit_counts_reconcile_with_rated_usage(spark, tangled_stage):
    event_count = Stage(spark, tangled_stage).events().count()
    uncosted_count = costing.uncosted_events(spark, tangled_stage).count()
    double_counted_df = costing.double_counted_events(spark, tangled_stage)
    extra_match_count = double_counted_df.agg(F.expr("sum(match_count - 1)")).first()[0]
    assert (
        costing.rated_usage(spark, tangled_stage).count()
        == event_count - uncosted_count + extra_match_count
    )


def test_rebilling_overwrites_only_the_requested_month(spark, priced_stage, warehouse):
    events = [
        make_event(day(31) + DAY - 1),
        make_event(day(32)),
        make_event(day(60) + DAY - 1),
        make_event(day(61)),
    ]
    low_rate_stage = priced_stage(events, [make_plan()], [rate(1, 1.0)])
    billing.monthly_sim_bills(spark, low_rate_stage, warehouse.folder)
    high_rate_stage = priced_stage(events, [make_plan()], [rate(1, 5.0)])
    bills_df = billing.monthly_sim_bills(
        spark, high_rate_stage, warehouse.folder, month=date(2024, 2, 15)
    )
    costs = sorted(bills_df.selectExpr("month(month)", "total_cost").collect())
    assert costs == [(1, 1), (2, 10), (3, 1)]


def test_audit_sample_contains_actual_charges_without_temporal_bias(
    spark, sample_stage
):
    charges_sql = """
        SELECT bundle_id, count(*) OVER bundle AS bundle_charges, sid, evt_dttm, mb, curr_cd, cost,
               percent_rank() OVER (bundle ORDER BY evt_dttm) AS place
        FROM charges WHERE is_kept WINDOW bundle AS (PARTITION BY bundle_id)"""
    population_pdf = run_reference_query(sample_stage, charges_sql).to_pandas()
    sample_pdf = billing.billing_audit_sample(spark, sample_stage).toArrow().to_pandas()
    matched_pdf = sample_pdf.merge(population_pdf, validate="one_to_one")
    assert len(matched_pdf) == len(sample_pdf)
    for bundle_id, charge_count in population_pdf.groupby("bundle_id").size().items():
        sample_numbers = sorted(
            matched_pdf[matched_pdf.bundle_id == bundle_id].sample_no
        )
        assert sample_numbers == list(range(1, min(charge_count, 20) + 1))
    percent_ranks = matched_pdf[matched_pdf.bundle_charges > 100].place
    assert abs(percent_ranks.mean() - 0.5) <= 1 / sqrt(len(percent_ranks))


def test_audit_sample_is_deterministic_per_seed(spark, scaled_out, make_stage):
    feeds = generate_edge_case_feeds(seed=4)
    stage = make_stage(**feeds)
    reordered_stage = make_stage(**{name: rows[::-1] for name, rows in feeds.items()})
    sample_df = billing.billing_audit_sample(spark, stage, size=3)
    assert_tables_equal(
        billing.billing_audit_sample(scaled_out, reordered_stage, size=3), sample_df
    )
    assert (
        billing.billing_audit_sample(spark, stage, size=3, seed=1)
        .exceptAll(sample_df)
        .count()
        > 0
    )
