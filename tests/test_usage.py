"""Tests for usage reports and deduplication: sort order, boundaries and persisted outputs."""

from datetime import date, timedelta

import pytest

from simledger.model import EVENTS
from simledger.operators.duplicates import get_first_copies
from simledger.plans import duplicates, usage
from simledger.sources.conform import with_micros_columns
from tests.compare import assert_tables_equal, run_reference_query, run_job_sql
from tests.faults import stopped_before
from tests.stages import HOUR, SECOND, day, make_event


def test_top_sim_breaks_ties_lexicographically_and_ranks_null_totals_last(
    spark, make_stage
):
    rows = [
        make_event(sid=9),
        make_event(sid=10),
        make_event(sid=None),
        make_event(sid=1, mb=None),
    ]
    stage = make_stage(usage_events=rows)
    assert usage.top_sim(spark, stage).collect() == [("10", 1.0)]
    assert [r.sid for r in usage.sim_league_table(spark, stage).collect()] == [
        "10",
        "9",
        None,
        "1",
    ]


def test_tech_filter_uses_case_insensitive_exact_match(spark, make_stage):
    stage = make_stage(
        usage_events=[
            make_event(tech=t) for t in ("4g", "4G", " 4g", "４Ｇ", "3g", None)
        ]
    )
    assert usage.count_tech_events(spark, stage, "4G").first().total_4g_events == 2


def test_daily_series_is_sorted_by_date_and_treats_missing_volume_as_zero(
    spark, make_stage
):
    rows = [
        make_event(day(3), 1234.5),
        make_event(day(3), float("nan")),
        make_event(day(1), None),
        make_event(None),
    ]
    assert usage.daily_usage_series(spark, make_stage(usage_events=rows)).collect() == [
        (date(2024, 1, 1), 0.0, "2024-01-01", "0"),
        (date(2024, 1, 3), 1234.5, "2024-01-03", "1,234"),
    ]


def test_session_continues_when_gap_equals_timeout(spark, make_stage):
    times = [-HOUR, 0, 0, HOUR, 2 * HOUR + 1000]
    stage = make_stage(
        usage_events=[make_event(ts, tech=t) for ts, t in zip(times, "aAbab")]
    )
    sessions = usage.usage_sessions(spark, stage, timedelta(hours=1))
    assert [(s.event_count, s.techs) for s in sorted(sessions.collect())] == [
        (4, 2),
        (1, 1),
    ]


def test_refresh_is_idempotent_and_writes_only_affected_dates(
    spark, make_stage, warehouse
):
    early = {"ld_dttm": day(5)}
    late = {"ld_dttm": day(100)}
    rows = [
        make_event(day(1), **early),
        make_event(day(2), **early),
        make_event(day(2), **late),
        make_event(day(3)),
    ]
    stage = make_stage(usage_events=rows)
    table = warehouse.table("daily_usage")
    with stopped_before("daily_usage", 2):
        usage.refresh_daily_usage(spark, stage, warehouse.folder)
    for _ in range(2):
        refreshed_df = usage.refresh_daily_usage(spark, stage, warehouse.folder)
        assert_tables_equal(refreshed_df, run_job_sql(stage, usage.refresh_daily_usage))
    written_df = spark.read.parquet(table.paths()[-1])
    assert sorted(row.event_date.day for row in written_df.collect()) == [2, 3]


def test_duplicate_groups_ignore_non_key_columns_and_sort_by_count_desc(
    spark, make_stage
):
    rows = [make_event(mb=None)] * 2 + [
        make_event(day(10) + n, pid=n) for n in (0, 1, 999, 1000)
    ]
    stage = make_stage(usage_events=rows)
    groups = duplicates.duplicate_groups(spark, stage).collect()
    assert [group.duplicate_count for group in groups] == [3, 2]
    assert duplicates.duplicate_summary(spark, stage).collect() == [(3, 2)]


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_union_of_deduplicated_and_removed_rows_equals_input(
    request, session, tangled_stage_with_nan, warehouse
):
    stage = tangled_stage_with_nan
    deduped_df = duplicates.deduplicate_events(
        request.getfixturevalue(session), stage, warehouse.folder
    )
    removed_df = warehouse.table("removed_usage_copies").read()
    assert_tables_equal(
        deduped_df.unionByName(removed_df), run_reference_query(stage, "FROM usage")
    )
    assert_tables_equal(
        get_first_copies(with_micros_columns(deduped_df)).select(
            *EVENTS.delivered_columns
        ),
        deduped_df,
    )


def test_near_duplicates_chain_across_multiple_time_buckets(spark, make_stage):
    seconds = [*range(-1500, 2500), *range(2501, 2504), 9000, 9000]
    stage = make_stage(usage_events=[make_event(second * SECOND) for second in seconds])
    chains = duplicates.near_duplicate_events(spark, stage).collect()
    assert [chain.row_count for chain in sorted(chains)] == [4000, 3]
