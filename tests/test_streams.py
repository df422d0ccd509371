"""Streams process each row exactly once, regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from simledger.model import EVENTS, INSTALLS
from simledger.plans import streams
from simledger.streaming import events, totals
from simledger.streaming.feeds import read_folder_stream
from simledger.streaming.running import run_until_caught_up
from tests.compare import assert_tables_equal, run_reference_query, run_job_sql
from tests.faults import stopped_before
from tests.stages import day, make_event, make_install, write_feed


@pytest.fixture
def interrupted(spark, tangled_stage, warehouse):
    """Return a runner that fails a job before each table's second-batch commit, then reruns it."""

    def run(job, *tables, **options):
        for table in tables:
            with stopped_before(table, 2):
                job(spark, tangled_stage, warehouse.folder, **options)
        return job(spark, tangled_stage, warehouse.folder, **options)

    return run


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streams.stream_daily_usage, [totals.DAILY_USAGE_TABLE]),
        (streams.stream_tech_windows, [totals.TECH_WINDOWS_TABLE]),
        (streams.stream_current_plan, [totals.CURRENT_PLANS_TABLE]),
        (
            streams.stream_rated_cost,
            [totals.UNCHARGED_USAGE_TABLE, totals.REVENUE_TABLE],
        ),
        (
            streams.stream_match_profiles,
            [
                events.NO_PROFILE_USAGE_TABLE,
                events.RELEASED_USAGE_TABLE,
                events.PENDING_USAGE_TABLE,
                events.KNOWN_PROFILES_TABLE,
            ],
        ),
    ],
)
def test_restarts_do_not_change_result(interrupted, tangled_stage, job, tables):
    assert_tables_equal(interrupted(job, *tables), run_job_sql(tangled_stage, job))


def test_load_ingests_each_row_once_with_unique_id(interrupted, tangled_stage):
    loaded_df = interrupted(streams.stream_load_usage, EVENTS.name)
    assert_tables_equal(
        loaded_df.select(*EVENTS.delivered_columns),
        run_reference_query(tangled_stage, "FROM usage"),
    )
    valid_df = loaded_df.filter("event_id > 0 and crtd_dttm = upd_dttm")
    counts = valid_df.agg(
        F.count_distinct("event_id"), F.count_distinct("crtd_dttm")
    ).first()
    assert counts == (loaded_df.count(), streams.BATCHES)


def test_deduplication_emits_one_source_row_per_key(interrupted, tangled_stage):
    deduped_df = interrupted(
        streams.stream_deduplicate_events, events.FIRST_COPIES_TABLE
    )
    expected_keys = run_reference_query(
        tangled_stage, "SELECT sid, evt_dttm, mb FROM records"
    )
    assert_tables_equal(deduped_df.select("sid", "evt_dttm", "mb"), expected_keys)
    source_rows = {
        tuple(row.values())
        for row in run_reference_query(tangled_stage, "FROM usage").to_pylist()
    }
    assert set(deduped_df.collect()) <= source_rows


def test_deduplicates_signed_zeros_nulls_and_nans_across_batches(spark, make_stage):
    volumes = [0.0, None, float("nan"), -0.0, None, -float("nan")]
    stage = make_stage(usage_events=[make_event(mb=mb) for mb in volumes])
    assert streams.stream_deduplicate_events(spark, stage, batches=2).count() == 3


def test_each_threshold_raises_one_alert(interrupted, tangled_stage):
    thresholds = 8, 700, 1400
    alerts = interrupted(
        streams.stream_usage_alerts, totals.ALERTS_TABLE, thresholds_mb=thresholds
    ).collect()
    query = """
        SELECT sid, date_trunc('month', evt_dttm)::DATE AS month, sum(mb) AS mb FROM records
        WHERE sid IS NOT NULL AND evt_dttm IS NOT NULL AND mb > 0 GROUP BY ALL"""
    monthly_mb = {
        (r["sid"], r["month"]): r["mb"]
        for r in run_reference_query(tangled_stage, query).to_pylist()
    }
    expected = [
        (*key, limit)
        for key, mb in monthly_mb.items()
        for limit in thresholds
        if mb >= limit
    ]
    assert sorted(alert[:3] for alert in alerts) == sorted(expected)
    assert all(
        a.threshold_mb <= a.mb_at_alert <= monthly_mb[a.sid, a.month] for a in alerts
    )


def test_replaying_uncommitted_batch_is_idempotent(spark, warehouse, tmp_path):
    def ingest_file(name, rows):
        write_feed(tmp_path / "landing" / name, "usage_events", rows)
        run_until_caught_up(
            spark,
            totals.daily_usage(
                read_folder_stream(spark, f"{tmp_path}/landing", EVENTS), warehouse
            ),
        )

    ingest_file("a.parquet", [make_event(day(1)), make_event(day(7000))])
    for commit_file in Path(warehouse.folder).glob("_progress/*/commits/*"):
        commit_file.unlink()
    ingest_file("b.parquet", [make_event(day(1))])
    table = warehouse.table(totals.DAILY_USAGE_TABLE)
    assert [row.event_count for row in sorted(table.read().collect())] == [2, 1]
    assert spark.read.parquet(table.paths()[-1]).count() == 1


def test_small_state_uses_few_partitions_and_preserves_session_config(
    spark, tangled_stage, warehouse
):
    streams.stream_daily_usage(spark, tangled_stage, warehouse.folder)
    state_stores = Path(warehouse.folder).glob("_progress/*/state/0/[0-9]*")
    assert len(list(state_stores)) == streams.CALENDAR_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_usage_stays_pending_until_profile_arrives(spark, warehouse, tmp_path):
    def ingest_installs(name, installs):
        write_feed(tmp_path / "installs" / name, "profile_installation", installs)
        usage_stream = read_folder_stream(spark, f"{tmp_path}/usage", EVENTS)
        install_stream = read_folder_stream(spark, f"{tmp_path}/installs", INSTALLS)
        run_until_caught_up(
            spark, events.match_profiles(usage_stream, install_stream, warehouse)
        )
        outputs = warehouse.table(
            events.RELEASED_USAGE_TABLE
        ).read(), events.get_pending_events(warehouse)
        return [sorted(str(row.pid) for row in df.collect()) for df in outputs]

    write_feed(
        tmp_path / "usage/a.parquet",
        "usage_events",
        [make_event(pid=p) for p in (1, 2, None)],
    )
    assert ingest_installs(
        "a.parquet", [make_install(pid=1), make_install(pid=None)]
    ) == [["1"], ["2", "None"]]
    assert ingest_installs(
        "b.parquet", [make_install(pid=1), make_install(pid=2)] * 2
    ) == [["1", "2"], ["None"]]


def test_multi_file_feed_is_streamed_in_place(spark, warehouse, tmp_path):
    for i in range(streams.BATCHES):
        part_file = tmp_path / f"stage/usage_events.parquet/{i}.parquet"
        write_feed(part_file, "usage_events", [make_event()])
    assert (
        streams.stream_load_usage(spark, f"{tmp_path}/stage", warehouse.folder).count()
        == 3
    )
    assert not Path(warehouse.path("inbox")).exists()
