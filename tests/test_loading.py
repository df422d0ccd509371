"""Tests for table loads, rejected rows, incremental load state and failure recovery."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from simledger import loader
from simledger.model import EVENTS, INSTALLS, PLANS, RATES, TABLES
from simledger.operators.loading import summarize_deliveries
from simledger.plans import loading, usage
from simledger.plans.end_to_end import run_end_to_end
from simledger.sources.stage import Stage
from tests.compare import assert_tables_equal, run_reference_query
from tests.faults import stopped_before
from tests.stages import day, make_event, write_feed


def assert_valid_ids(events_df):
    ids = [row.event_id for row in events_df.collect()]
    assert min(ids) > 0 and len(set(ids)) == len(ids)


def test_loads_all_events_with_unique_ids(spark, tangled_stage):
    loaded_df = loading.load_usage_events(
        spark, tangled_stage, load_time=datetime(2024, 3, 10, 2, 30)
    )
    ts_sql = "TIMESTAMP '2024-03-10 02:30:00'"
    expected = run_reference_query(
        tangled_stage,
        f"SELECT *, {ts_sql} AS crtd_dttm, {ts_sql} AS upd_dttm FROM usage",
    )
    assert_tables_equal(loaded_df.drop("event_id"), expected)
    assert_valid_ids(loaded_df)


def test_loaded_and_rejected_counts_reconcile_after_reload(
    spark, tangled_stage, warehouse
):
    for _ in range(2):
        loading.load_all_tables(spark, tangled_stage, warehouse.folder)
    for spec in TABLES:
        table = warehouse.table(spec.name)
        reject_table = warehouse.table(f"{spec.name}_rejects")
        rejected_count = reject_table.read().count() if reject_table.exists() else 0
        assert (rejected_count > 0) == (spec is not EVENTS)
        assert (
            table.read().count() + rejected_count
            == Stage(spark, tangled_stage).raw(spec.name).count()
        )
        assert table.properties()["row_count"] == table.read().count()
        assert table.read().schema.simpleString() == spec.schema.simpleString()
    assert warehouse.table(PLANS.name).properties()["constraints"] == {
        "primary_key": "asset_id",
        "foreign_keys": {"fk_sim_rate_card": "bundle_id -> rate_card.bundle_id"},
        "required": ["asset_id", "bundle_id"],
    }


def test_missing_column_fails_before_any_write(spark, make_stage, warehouse):
    stage = make_stage(usage_events=[make_event()])
    path = f"{stage}/usage_events.parquet"
    pq.write_table(pq.read_table(path).drop_columns("apn_nm"), path)
    with pytest.raises(ValueError, match="lacks apn_nm"):
        loading.load_all_tables(spark, stage, warehouse.folder)
    assert not Path(warehouse.folder).exists()


def test_append_fills_omitted_columns_and_rejects_missing_key(spark, warehouse):
    table = loader.create_table(warehouse, INSTALLS)
    load_time = datetime(2024, 5, 1)
    input_df = spark.sql(
        "select '1' as profile, cast(null as timestamp_ntz) as crtd_dttm"
    )
    loader.append_rows(table, INSTALLS, input_df, load_time)
    with pytest.raises(Exception, match="profile must not be null"):
        loader.append_rows(table, INSTALLS, spark.sql("select '2' as sim"))
    assert table.read().collect() == [("1", None, None, None, None, None, load_time)]


def test_appends_each_file_exactly_once_after_failure(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    table = warehouse.table(EVENTS.name)
    write_feed(
        landing_dir / "upload 100% [a].parquet",
        "usage_events",
        [make_event(mb=1.0)] * 2,
    )
    assert loader.append_new_files(warehouse, str(landing_dir)) == 1
    initial_rows = table.read().collect()

    write_feed(landing_dir / "empty.parquet", "usage_events", [])
    assert loader.append_new_files(warehouse, str(landing_dir)) == 1
    write_feed(landing_dir / "b.parquet", "usage_events", [make_event(mb=2.0)])
    with stopped_before(EVENTS.name, 3):
        loader.append_new_files(warehouse, str(landing_dir))
    assert [loader.append_new_files(warehouse, str(landing_dir)) for _ in range(2)] == [
        1,
        0,
    ]

    final_rows = sorted(table.read().collect())
    assert final_rows[:2] == initial_rows and [row.mb for row in final_rows] == [
        1.0,
        1.0,
        2.0,
    ]
    assert_valid_ids(table.read())


def test_delivery_append_assigns_increasing_ids_and_is_idempotent(
    spark, tangled_stage, warehouse
):
    summary_df = loading.append_usage_deliveries(spark, tangled_stage, warehouse.folder)
    expected_sql = """
        SELECT CASE WHEN ld_dttm < '2024-03-01' THEN 1 WHEN ld_dttm < '2024-04-01' THEN 2 ELSE 3 END
                   AS delivery,
               count(*) AS row_count, sum(mb) AS total_mb, count(*) AS distinct_ids
        FROM usage GROUP BY ALL"""
    assert_tables_equal(
        summary_df.drop("first_id", "last_id"),
        run_reference_query(tangled_stage, expected_sql),
    )
    id_bounds = [
        bound
        for row in sorted(summary_df.collect())
        for bound in (row.first_id, row.last_id)
    ]
    assert id_bounds == sorted(set(id_bounds)) and id_bounds[0] > 0
    assert_tables_equal(
        loading.append_usage_deliveries(spark, tangled_stage, warehouse.folder),
        summary_df,
    )


def test_delivery_summary_counts_duplicate_ids_once(spark):
    ids = [*range(1, 200), 63, 64, 64, 2**33 + 1, 2**63 - 1]
    rows = [*((1, event_id, 0.5) for event_id in ids), (2, 63, None)]
    summary_df = summarize_deliveries(
        spark.createDataFrame(rows, "delivery int, event_id long, mb double")
    )
    assert sorted(summary_df.collect()) == [
        (1, 204, 102.0, 201, 1, 2**63 - 1),
        (2, 1, None, 1, 63, 63),
    ]


def test_clustered_files_are_sorted_and_pruned_by_date(
    spark, tangled_stage, warehouse, tmp_path
):
    loading.write_clustered_tables(spark, tangled_stage, warehouse.folder)
    sort_columns_by_table = {
        EVENTS: ["pid"],
        PLANS: ["asset_id", "eff_dttm"],
        INSTALLS: ["sim", "start_ts"],
    }
    for spec, sort_columns in sort_columns_by_table.items():
        sort_order = [(name, "ascending") for name in sort_columns]
        for path in Path(warehouse.path(spec.name)).rglob("*.parquet"):
            keys = pq.ParquetFile(path).read(sort_columns)
            assert keys == keys.sort_by(sort_order, null_placement="at_start")
    assert warehouse.table(RATES.name).read().count() > 0

    write_feed(
        tmp_path / "landing/late.parquet",
        "usage_events",
        [make_event(day(32), sid=500)],
    )
    loader.append_new_files(warehouse, f"{tmp_path}/landing")
    assert_valid_ids(warehouse.table(EVENTS.name).read())
    for path in Path(warehouse.path(EVENTS.name)).rglob("*.parquet"):
        if path.parent.name != "event_date=2024-02-01":
            path.write_text("spoilt on purpose: reading this file would fail")
    filtered_df = warehouse.events_between(
        datetime(2024, 2, 1), datetime(2024, 2, 1, 3)
    )
    expected_sql = """
        SELECT sid FROM usage WHERE evt_dttm BETWEEN '2024-02-01' AND '2024-02-01 03:00:00'
        UNION ALL SELECT '500'"""
    assert_tables_equal(
        filtered_df.select("sid"), run_reference_query(tangled_stage, expected_sql)
    )


def test_malformed_text_rows_are_quarantined_unchanged(spark, tangled_stage, warehouse):
    loading.load_text_usage(spark, tangled_stage, warehouse.folder)
    malformed_sql = "SELECT * EXCLUDE (evt_ns, mb_value, ld_ns) FROM text_usage WHERE bad_field IS NOT NULL"
    assert_tables_equal(
        warehouse.table("reseller_usage_quarantine").read(),
        run_reference_query(tangled_stage, malformed_sql),
    )
    assert_valid_ids(warehouse.table(loading.RESELLER_EVENTS_TABLE).read())


def test_end_to_end_run_writes_nothing_when_feeds_are_missing(
    spark, tmp_path, warehouse
):
    write_feed(
        tmp_path / "stage" / "usage_events.parquet", "usage_events", [make_event()]
    )
    with pytest.raises(FileNotFoundError, match="rate_card.parquet"):
        run_end_to_end(spark, f"{tmp_path}/stage", warehouse.folder)
    assert not Path(warehouse.folder).exists()
