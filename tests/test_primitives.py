"""Tests for the primitives against brute-force results and under data skew."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from simledger.primitives.graphs import connected_components, find_roots
from simledger.primitives.intervals import (
    WindowIndex,
    intersect_windows,
    aggregate_window_segments,
)
from simledger.primitives.lookup import MAX_BROADCAST_ROWS, fits_broadcast, lookup_join
from simledger.primitives.ordering import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from simledger.primitives.quantiles import exact_percentiles
from simledger.primitives.rows import COPIES_PER_CHUNK, repeat_rows
from simledger.sources.scratch import materialize

WINDOWS_STRATEGY = st.lists(
    st.builds(
        lambda key, start, length, value: (key, start, start + length, value),
        st.sampled_from([1, 1, 1, 2, 3]),
        st.integers(-40, 40),
        st.integers(1, 30),
        st.integers(0, 9),
    ),
    min_size=30,
)


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), list(columns)))


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def wide(scaled_out):
    session = scaled_out.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@given(WINDOWS_STRATEGY)
def test_point_in_time_join_matches_exactly_the_containing_windows(scaled_out, windows):
    facts = [(key, ts) for key in (1, 2, 4) for ts in range(-45, 75)]
    index = WindowIndex(
        create_df(scaled_out, windows, "key", "since", "until", "value"), ["key"]
    )
    joined_df = index.join(create_df(scaled_out, facts, "key", "at"), "at").select(
        "key", "at", "value"
    )
    assert sorted(joined_df.collect()) == sorted(
        (key, ts, value)
        for key, ts in facts
        for window_key, start, end, value in windows
        if window_key == key and start <= ts < end
    )


@given(WINDOWS_STRATEGY, WINDOWS_STRATEGY)
def test_intersect_windows_returns_each_overlapping_pair_once(scaled_out, left, right):
    overlaps_df = intersect_windows(
        create_df(scaled_out, left, "key", "since", "until", "a"),
        create_df(scaled_out, right, "key", "since", "until", "b"),
        ["key"],
    )
    assert sorted(
        overlaps_df.select("key", "since", "until", "a", "b").collect()
    ) == sorted(
        (left_key, max(start1, start2), min(end1, end2), a, b)
        for left_key, start1, end1, a in left
        for right_key, start2, end2, b in right
        if left_key == right_key and max(start1, start2) < min(end1, end2)
    )


@given(WINDOWS_STRATEGY)
def test_segments_aggregate_all_overlapping_windows(scaled_out, windows):
    df = create_df(scaled_out, windows, "key", "since", "until", "value")
    segments = aggregate_window_segments(df, ["key"], value=F.sum).collect()
    expected = Counter()
    for key, start, end, value in windows:
        expected.update({(key, ts): value for ts in range(start, end)})
    actual = [
        ((s.key, ts), s.value) for s in segments for ts in range(s.since, s.until)
    ]
    assert sorted(actual) == sorted(expected.items())


@given(st.lists(st.integers(-9, 9), min_size=30))
def test_running_aggregates_carry_across_partitions(scaled_out, values):
    df = create_df(
        scaled_out,
        [(0, n, value) for n, value in enumerate(values)],
        "key",
        "n",
        "value",
    )
    aggs = {
        "before": RunningAggregate(F.sum, "value"),
        "after": RunningAggregate(F.min, "value", later=True),
    }
    result_df = add_running_aggregates(df, "key", ["n"], **aggs).select("n", *aggs)
    assert sorted(result_df.collect()) == [
        (n, sum(values[:n]) if n else None, min(values[n + 1 :], default=None))
        for n in range(len(values))
    ]


@given(st.lists(st.integers(0, 2**62) | st.integers(2**50 - 9, 2**50 + 9), min_size=40))
@example([0, 0, 0, 1])
@example([2**50 - 1, 2**50 - 2**40, 2**50, 2**63 - 1])
def test_percentiles_are_exact(spark, values):
    df = create_df(spark, [(0, value) for value in values], "key", "value")
    percentiles = (1, 50, 95, 100)
    expected = [sorted(values)[(len(values) * p + 99) // 100 - 1] for p in percentiles]
    assert exact_percentiles(df, ["key"], "value", percentiles).collect() == [
        (0, *expected)
    ]


def test_overlapping_windows_are_summed_without_join_fanout(spark):
    size = 40_000
    windows_df = spark.range(size).selectExpr(
        "0 key", "id since", f"id + {size} until", "1 n"
    )
    facts_df = spark.range(2 * size - 1).selectExpr("0 as key", "id as at")
    joined_df = WindowIndex(windows_df, ["key"], sums=["n"]).join(facts_df, "at")
    correct_count = F.count_if(F.expr(f"n = least(at + 1, {2 * size - 1} - at)"))
    assert joined_df.agg(F.count("*"), correct_count).first() == (
        2 * size - 1,
        2 * size - 1,
    )


def test_roots_are_found_at_any_depth(spark):
    chain_df = create_df(spark, [(n, n - 1) for n in range(1, 130)], "node", "parent")
    assert sorted(find_roots(chain_df).collect()) == [(n, 0, n) for n in range(1, 130)]


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_connected_components_of_long_chains_rings_and_stars(request, session):
    nodes = random.Random(0).sample(range(1000), 300)
    chain = nodes[:200]
    ring = nodes[200:250]
    star = nodes[250:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((max(star), node) for node in star),
    ]
    edges_df = create_df(request.getfixturevalue(session), edges * 2, "a", "b")
    assert sorted(connected_components(edges_df).collect()) == sorted(
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_lookup_join_distributes_hot_key_across_partitions(wide, hot_key):
    facts_df = wide.range(90_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) as key"
    )
    dimension_df = wide.range(90_000).selectExpr("id as key", "id as value")
    joined_df = lookup_join(facts_df, dimension_df, ["key"], "left")
    assert joined_df.filter("key <=> value").count() == 90_000
    assert get_max_partition_fraction(joined_df) < 0.15


def test_small_files_exceeding_row_limit_are_not_broadcast(spark):
    def create_compressible_df(num_rows):
        return materialize(spark.range(num_rows).selectExpr("hash(id) % 8 as code"))

    assert fits_broadcast(create_compressible_df(MAX_BROADCAST_ROWS))
    assert not fits_broadcast(create_compressible_df(MAX_BROADCAST_ROWS + 1))


def test_row_numbering_is_consecutive_and_distributes_ties(wide):
    df = wide.range(30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 7, id) as value"
    )
    numbered_df = add_row_numbers(df, [F.asc("value")], "number", start=5)
    expected = enumerate(sorted(row.value for row in df.collect()), start=5)
    assert sorted(numbered_df.collect()) == list(expected)
    assert get_max_partition_fraction(numbered_df) < 0.25


def test_repeat_rows_distributes_large_counts_across_partitions(wide):
    copies = 30 * COPIES_PER_CHUNK + 1
    repeated_df = repeat_rows(
        create_df(wide, [("a", copies), ("b", 0)], "name", "copies"), "copies"
    )
    assert repeated_df.groupBy("name").count().collect() == [("a", copies)]
    assert get_max_partition_fraction(repeated_df) < 0.25
