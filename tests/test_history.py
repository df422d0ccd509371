"""Tests for plan timelines and for merging updates into the stored plan history."""

from datetime import datetime

from simledger.model import PLANS
from simledger.plans import history
from tests.compare import assert_tables_equal, run_reference_query
from tests.faults import stopped_before
from tests.stages import day, make_plan


def test_detects_overlaps_against_all_earlier_versions(spark, make_stage):
    plans = [
        make_plan(1, 1, 10),
        make_plan(2, 2, 3),
        make_plan(3, 5, 6),
        make_plan(4, 10, 12),
    ]
    overlaps = history.plan_overlaps(
        spark, make_stage(sim_card_plan_history=plans)
    ).collect()
    assert sorted((row.bundle_id, row.prior_end.day, row.kind) for row in overlaps) == [
        (2, 10, "overlap"),
        (3, 10, "overlap"),
        (4, 10, "touch"),
    ]


def test_repair_resumes_outer_plan_after_nested_plan_and_merges_renewals(
    spark, make_stage
):
    plans = [
        make_plan(1, 1, 10),
        make_plan(2, 3, 5),
        make_plan(1, 10, 12),
        make_plan(1, 20),
    ]
    timeline_df = history.repair_plan_history(
        spark, make_stage(sim_card_plan_history=plans)
    )
    periods = timeline_df.selectExpr(
        "day(eff_dttm)", "day(x_dttm)", "bundle_id"
    ).collect()
    assert sorted(periods) == [(1, 3, 1), (3, 5, 2), (5, 12, 1), (20, None, 1)]


def test_merge_is_atomic_and_idempotent(spark, tangled_stage, warehouse):
    table = warehouse.table(PLANS.name)
    with stopped_before(PLANS.name, 2):
        history.merge_plan_updates(spark, tangled_stage, warehouse.folder)
    pre_merge_sql = "FROM plans WHERE asset_id IS NOT NULL AND bundle_id IS NOT NULL"
    assert_tables_equal(
        table.read().drop("crtd_dttm"),
        run_reference_query(tangled_stage, pre_merge_sql),
    )

    history.merge_plan_updates(spark, tangled_stage, warehouse.folder)
    merged_snapshot = table.read().toArrow()
    post_merge_sql = "SELECT * EXCLUDE (action) FROM merged_plans"
    assert_tables_equal(
        merged_snapshot.drop_columns("crtd_dttm"),
        run_reference_query(tangled_stage, post_merge_sql),
    )
    history.merge_plan_updates(
        spark, tangled_stage, warehouse.folder, datetime(2020, 1, 1)
    )
    assert_tables_equal(table.read(), merged_snapshot)

    reject_tables = ("sim_card_plan_history_rejects", "sim_card_plan_updates_rejects")
    expected_rejects = run_reference_query(
        tangled_stage, "FROM plan_rows EXCEPT ALL FROM plan_versions"
    )
    assert (
        sum(warehouse.table(name).read().count() for name in reject_tables)
        == expected_rejects.num_rows
    )


def test_overlap_guard_applies_updates_atomically_per_sim(spark, make_stage, warehouse):
    existing_plans = [
        make_plan(1, sim=1),
        make_plan(1, sim=2),
        make_plan(1, sim=3),
        make_plan(1, sim=3),
    ]
    valid_updates = [
        make_plan(1, 1, 10, sim=1, upd_dttm=day(10)),
        make_plan(2, 10, sim=1),
    ]
    overlapping_updates = [make_plan(2, 10, sim=2), make_plan(3, -9, -5, sim=2)]
    stage = make_stage(
        sim_card_plan_history=existing_plans,
        sim_card_plan_updates=valid_updates + overlapping_updates,
    )
    validation_df = history.guard_plan_overlaps(spark, stage, warehouse.folder)
    assert sorted(validation_df.collect()) == [("1", 2, 0, True), ("2", 2, 1, False)]

    history_df = warehouse.table(PLANS.name).read().orderBy("asset_id", "bundle_id")
    assert history_df.selectExpr("asset_id", "bundle_id", "day(x_dttm)").collect() == [
        ("1", 1, 10),
        ("1", 2, None),
        ("2", 1, None),
        ("3", 1, None),
        ("3", 1, None),
    ]
    quarantined_df = (
        warehouse.table("plan_update_quarantine").read().select("asset_id", "bundle_id")
    )
    assert sorted(quarantined_df.collect()) == [("2", 2), ("2", 3)]


def test_overlap_guard_preserves_existing_rows_with_null_start(
    spark, make_stage, warehouse
):
    existing_plans = [
        make_plan(1, since, sim=sim) for sim in (1, 2) for since in (1, None)
    ]
    stage = make_stage(
        sim_card_plan_history=existing_plans,
        sim_card_plan_updates=[make_plan(2, sim=2)],
    )
    assert history.guard_plan_overlaps(spark, stage, warehouse.folder).first().accepted
    history_df = warehouse.table(PLANS.name).read().orderBy("asset_id", "eff_dttm")
    assert history_df.selectExpr(
        "asset_id", "bundle_id", "day(eff_dttm)"
    ).collect() == [
        ("1", 1, None),
        ("1", 1, 1),
        ("2", 1, None),
        ("2", 2, 1),
    ]
