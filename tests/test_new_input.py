"""Incremental jobs take in whatever has arrived since their last run, each row once."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from simledger.model import EVENTS, PLANS
from simledger.plans import billing, loading, streams, usage
from simledger.sources.deliveries import NANOS_AS_LONG
from simledger.streaming.events import PENDING_USAGE_TABLE
from tests.compare import assert_tables_equal, run_job_sql
from tests.faults import stopped_before
from tests.stages import (
    FEED_SCHEMAS,
    day,
    make_event,
    make_install,
    make_plan,
    rate,
    write_feed,
)


class IncrementalStage:
    """A stage whose usage and plan feeds are folders. Delivery n is one row of SIM n each."""

    def __init__(self, folder: Path):
        self.path = folder
        self.folder = str(folder)
        self.deliveries = 0
        installs = [make_install(pid=n, sim=n) for n in range(1, 9)]
        write_feed(
            folder / "profile_installation.parquet", "profile_installation", installs
        )
        write_feed(folder / "rate_card.parquet", "rate_card", [rate()])
        write_feed(
            folder / "sim_card_plan_updates.parquet", "sim_card_plan_updates", []
        )

    def deliver(self, count: int = 1, **fields) -> None:
        for n in range(self.deliveries + 1, self.deliveries + count + 1):
            rows = {
                EVENTS.name: make_event(sid=n, pid=n, mb=2000.0, **fields),
                PLANS.name: make_plan(sim=n),
            }
            for feed, row in rows.items():
                write_feed(self.path / f"{feed}.parquet/{n}.parquet", feed, [row])
        self.deliveries += count


@pytest.fixture
def stage(tmp_path):
    return IncrementalStage(tmp_path / "stage")


def write_timestamp_event(path: Path, unit: str) -> None:
    """One event of January 10, whose time is a timestamp instead of a number."""
    table = pa.Table.from_pylist([make_event()], FEED_SCHEMAS[EVENTS.name])
    typed = table["evt_dttm"].cast(pa.timestamp("ns")).cast(pa.timestamp(unit))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.drop_columns("evt_dttm").append_column("evt_dttm", typed), path
    )


# How many deliveries each stream's result accounts for.
DELIVERY_COUNT_EXPRS = {
    streams.stream_load_usage: "count(*)",
    streams.stream_daily_usage: "sum(event_count)",
    streams.stream_deduplicate_events: "count(*)",
    streams.stream_rated_cost: "sum(event_count)",
    streams.stream_match_profiles: "sum(event_count) filter (where status = 'released')",
    streams.stream_tech_windows: "sum(event_count) / 4",
    streams.stream_usage_alerts: "count(*)",
    streams.stream_current_plan: "count(*)",
}


def test_streams_take_in_new_files_however_few_there_were(spark, tmp_path):
    def seen_after_each_delivery(job):
        stage = IncrementalStage(tmp_path / job.__name__)
        seen = []
        for _ in range(4):
            stage.deliver()
            result = job(spark, stage.folder, f"{stage.folder}_target")
            seen += result.selectExpr(DELIVERY_COUNT_EXPRS[job]).first()
        return job.__name__, seen

    with ThreadPoolExecutor(len(DELIVERY_COUNT_EXPRS)) as pool:
        results = dict(pool.map(seen_after_each_delivery, DELIVERY_COUNT_EXPRS))
    assert results == dict.fromkeys(results, [1, 2, 3, 4])


def test_stream_refuses_a_single_file_that_was_replaced(spark, make_stage, warehouse):
    stage = make_stage(usage_events=[make_event()])
    streams.stream_load_usage(spark, stage, warehouse.folder)
    write_feed(
        Path(stage, "usage_events.parquet"),
        EVENTS.name,
        [make_event(), make_event(sid=2)],
    )
    with pytest.raises(ValueError, match="not the file"):
        streams.stream_load_usage(spark, stage, warehouse.folder)


@pytest.mark.parametrize("unit", ["us", "ns"])
def test_typed_timestamps_are_read_in_any_session(spark, stage, unit):
    plain = spark.newSession()
    plain.conf.set(NANOS_AS_LONG, "false")
    write_timestamp_event(stage.path / "usage_events.parquet/typed.parquet", unit)
    for job in (usage.daily_usage, streams.stream_daily_usage):
        assert [row.event_date for row in job(plain, stage.folder).collect()] == [
            date(2024, 1, 10)
        ]
    stage.deliver()
    with (
        pytest.raises(ValueError, match="timestamp") if unit == "us" else nullcontext()
    ):
        assert streams.stream_daily_usage(plain, stage.folder).first().event_count == 2


def test_held_events_are_written_once(spark, make_stage, warehouse):
    stage = make_stage(usage_events=[make_event(pid=n) for n in range(30)])
    streams.stream_match_profiles(spark, stage, warehouse.folder)
    written = Path(warehouse.path(PENDING_USAGE_TABLE)).rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in written) == 30


def test_refresh_counts_late_files_once_wherever_the_cutoff_is(spark, stage, warehouse):
    def refresh(**options):
        refreshed = usage.refresh_daily_usage(
            spark, stage.folder, warehouse.folder, **options
        )
        (row,) = refreshed.collect()
        return row.previous_mb, row.event_count, row.action

    stage.deliver(2, ld_dttm=day(10))
    assert refresh() == (4000, 2, "unchanged")
    stage.deliver(ld_dttm=day(11))
    assert refresh() == refresh(cutoff=date(2024, 5, 1)) == (4000, 3, "updated")
    write_feed(
        stage.path / "usage_events.parquet/1.parquet", EVENTS.name, [make_event()] * 5
    )
    assert refresh() == (4000, 7, "updated")


def test_refresh_follows_a_warehouse(spark, stage, warehouse):
    landing = f"{stage.folder}/usage_events.parquet"
    for expected in (1, 2):
        stage.deliver()
        loading.append_landing_folder(spark, landing, warehouse.folder)
        refreshed = usage.refresh_daily_usage(spark, warehouse.folder, warehouse.folder)
        assert refreshed.first().event_count == expected


def test_deliveries_grow_with_the_stage(spark, stage, warehouse):
    stage.deliver(2, ld_dttm=day(70))
    loading.append_usage_deliveries(
        spark, stage.folder, warehouse.folder, offered=(1, 2, 3, 2)
    )
    stage.deliver(ld_dttm=day(70))
    stage.deliver(ld_dttm=None)
    summary = loading.append_usage_deliveries(spark, stage.folder, warehouse.folder)
    assert sorted(row[:2] for row in summary.collect()) == [(2, 3), (3, 1)]


def test_landed_files_are_known_by_relative_path_and_read_by_their_own_fields(
    spark, warehouse, tmp_path
):
    def append(folder):
        return loading.append_landing_folder(
            spark, str(folder), warehouse.folder
        ).first()

    started = datetime.now(UTC).replace(tzinfo=None)
    landing = tmp_path / "landing"
    landing.mkdir()
    assert append(landing) == (0, 0, 0)
    for name in ("a.parquet", "monday/a.parquet", "_draft=1/a.parquet", ".a.parquet"):
        write_feed(landing / name, EVENTS.name, [make_event()])
    write_timestamp_event(landing / "typed.parquet", "us")
    assert append(landing) == (3, 3, 3)
    assert append(moved := landing.rename(tmp_path / "moved")) == (0, 0, 3)
    stored = warehouse.table(EVENTS.name).read().collect()
    assert all(
        r.evt_dttm == datetime(2024, 1, 10) and r.crtd_dttm >= started for r in stored
    )

    write_feed(moved / "b.parquet", EVENTS.name, [make_event()])
    pq.write_table(
        pq.read_table(moved / "b.parquet").drop_columns("mb"), moved / "c.parquet"
    )
    with pytest.raises(ValueError, match="lacks mb"):
        append(moved)


def test_usage_is_loaded_at_the_present_time_by_default(spark, make_stage):
    started = datetime.now(UTC).replace(tzinfo=None)
    loaded = loading.load_usage_events(spark, make_stage(usage_events=[make_event()]))
    assert loaded.first().crtd_dttm >= started


def test_billing_cycle_reprices_old_usage_once_across_a_stop(
    spark, make_stage, warehouse
):
    stage = make_stage(
        usage_events=[make_event(day(10)), make_event(day(40))],
        usage_events_next=[make_event(day(10), ld_dttm=day(125)), make_event(day(11))],
        profile_installation=[make_install()],
        sim_card_plan_history=[make_plan(1)],
        sim_card_plan_updates=[make_plan(2, since=35)],
        rate_card=[rate(1, 1.0), rate(2, 5.0)],
    )
    with stopped_before(billing.BILLS_TABLE, 2):
        billing.run_billing_cycle(spark, stage, warehouse.folder)
    for _ in range(2):
        changes = billing.run_billing_cycle(spark, stage, warehouse.folder)
        assert sorted(
            (row.month.month, row.bundle_id, *row[4:]) for row in changes.collect()
        ) == [
            (1, 1, 1, 1.0, 2, 2.0),
            (2, 1, 1, 1.0, 0, None),
            (2, 2, 0, None, 1, 5.0),
        ]
    assert_tables_equal(changes, run_job_sql(stage, billing.run_billing_cycle))
    assert warehouse.table(billing.BILLS_TABLE).read().count() == 2


def test_quarantined_rows_are_admitted_once_their_parent_arrives(
    spark, make_stage, warehouse
):
    stage = make_stage(
        usage_events=[make_event(), make_event(pid=2), make_event(pid=None)],
        profile_installation=[make_install()],
        sim_card_plan_history=[make_plan()],
    )
    for rates, reasons in (([], ["cascaded", "orphan"]), ([rate()], ["orphan"])):
        write_feed(Path(stage, "rate_card.parquet"), "rate_card", rates)
        loading.publish_consistent_tables(spark, stage, warehouse.folder)
        quarantine = warehouse.table("usage_events_quarantine").read()
        assert sorted(row.reason for row in quarantine.collect()) == reasons
        assert warehouse.events().count() == 3 - len(reasons)
