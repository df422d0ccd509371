"""Tests for epoch and ID conversion, numeric string parsing and label formatting."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from simledger.functions import clock, text
from simledger.sources.stage import Stage
from tests.stages import day, make_event


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def make_stage_with_retyped_field(spark, make_stage, field, values):
    """Create a stage whose usage feed has `field` replaced with values of a different type."""
    stage = Stage(spark, make_stage(usage_events=[make_event()] * len(values)))
    path = stage.path("usage_events")
    pq.write_table(
        pq.read_table(path).drop_columns(field).append_column(field, values), path
    )
    return stage


@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=50))
@example([-1, 0, 999, 1704153599999999999, 1710037800123456789, 2**63 - 1, -(2**63)])
def test_nanoseconds_floor_to_utc_microseconds(spark, nanos):
    def decode(ns):
        micros = clock.ns_to_micros(ns)
        timestamp = clock.to_timestamp(micros)
        date_and_hour = clock.utc_date(micros), clock.utc_hour(micros)
        return F.struct(timestamp, clock.to_micros(timestamp), *date_and_hour)

    for ns, decoded in zip(nanos, evaluate(spark, decode, nanos, pa.int64())):
        expected_time = datetime(1970, 1, 1) + timedelta(microseconds=ns // 1000)
        assert decoded == (
            expected_time,
            ns // 1000,
            expected_time.date(),
            expected_time.hour,
        )


def test_load_timestamp_defaults_to_same_current_utc_time_for_all_rows(spark):
    start_time = datetime.now(UTC)
    (load_time,) = {
        row[0] for row in spark.range(100).select(clock.load_timestamp()).collect()
    }
    assert start_time <= load_time.replace(tzinfo=UTC) <= datetime.now(UTC)


def test_infers_epoch_unit_from_magnitude(spark):
    units = {
        None: "null",
        0: "s",
        10**11 - 1: "s",
        -(10**11): "ms",
        10**14: "us",
        -(2**63): "ns",
    }
    assert evaluate(spark, clock.epoch_unit, list(units), pa.int64()) == list(
        units.values()
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (pa.array([1001, None], pa.int32()), ["1001", None]),
        (pa.array([1001.0, 41000000539.0, None]), ["1001", "41000000539", None]),
        (pa.array([Decimal("12.00")]), ["12"]),
        (pa.array(["007", " 1"]), ["007", " 1"]),
    ],
)
def test_casts_ids_to_decimal_strings(spark, make_stage, values, expected):
    events_df = make_stage_with_retyped_field(spark, make_stage, "sid", values).events()
    assert [row.sid for row in events_df.collect()] == expected


@pytest.mark.parametrize(
    ("field", "value"), [("sid", 1.5), ("sid", float("nan")), ("mb", "abc")]
)
def test_unconvertible_value_raises(spark, make_stage, field, value):
    with pytest.raises(PySparkException):
        make_stage_with_retyped_field(
            spark, make_stage, field, pa.array([value])
        ).events().collect()


@pytest.mark.parametrize(
    "values",
    [
        pa.array([day(70)], pa.timestamp("ns")),
        pa.array([day(70) // 1000], pa.timestamp("us")),
        pa.array([day(70) // 1000], pa.timestamp("us", "UTC")),
        pa.array([date(2024, 3, 10)]),
        pa.array([Decimal(day(70))], pa.decimal128(38, 0)),
    ],
    ids=lambda values: str(values.type),
)
def test_reads_event_time_from_alternate_source_types(spark, make_stage, values):
    event_time = datetime(2024, 3, 10)
    df = make_stage_with_retyped_field(
        spark, make_stage, "evt_dttm", values
    ).events_between(event_time, event_time)
    assert [row.evt_dttm for row in df.collect()] == [event_time]


# The malformed numbers below are synthetic test data.
@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            text.parse_integer,
            {" +07 ": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "1e3", "-"],
        ),
        (
            text.parse_decimal,
            {".5": 0.5, "5.": 5, "-1E2": -100},
            ["1,5", "NaN", "1e999", "1d", "."],
        ),
        (
            text.canonical_id,
            {" 007": "7", "7.00": "7", "000": "0"},
            ["7.", "7.5", "-7", "7e0"],
        ),
    ],
)
def test_text_is_parsed_strictly(spark, parse, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, None, "", " ", "5\n", "\t5", "５"])
    assert evaluate(spark, parse, list(expected), pa.string()) == list(
        expected.values()
    )


def test_volume_labels_match_python_formatting(spark):
    numbers = [0.0, 0.5, 1.5, 2.5, -0.25, 12345.5, -1234567.89, 1e15]
    labels = evaluate(spark, text.thousands_label, numbers, pa.float64())
    assert labels == [format(number, ",.0f") for number in numbers]
