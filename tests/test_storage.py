"""Tests for stage listing, table storage and scratch space."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from simledger.plans.loading import list_stage
from simledger.sources import files, scratch
from simledger.sources.table import MAX_UPSERT_FOLDERS, Table
from tests.faults import stopped_before
from tests.stages import make_event, write_feed

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a [strange] folder/things")


def create_key_value_df(spark, values: str):
    return spark.sql(f"select * from values {values} as pairs(key, value)")


def test_list_stage_reports_files_folders_and_missing_feeds(spark, tmp_path):
    parts = [
        tmp_path / "usage_events.parquet" / name
        for name in ("a.parquet", "day=1/b.parquet")
    ]
    for path in (
        *parts,
        tmp_path / "rate_card.parquet",
        tmp_path / "Profile_Installation.parquet",
    ):
        write_feed(path, "usage_events", [make_event()])
    for hidden_file in ("_SUCCESS", "_x=1", ".a.parquet.tmp"):
        (tmp_path / "usage_events.parquet" / hidden_file).write_text("not data")
    (tmp_path / "sim_card_plan_history.parquet").touch()

    size = parts[0].stat().st_size
    listing = list_stage(spark, str(tmp_path)).collect()
    assert {
        row.name: (row.present, row.size_bytes, row.modified is None) for row in listing
    } == {
        "usage_events.parquet": (True, 2 * size, False),
        "rate_card.parquet": (True, size, False),
        "profile_installation.parquet": (False, 0, True),
        "sim_card_plan_history.parquet": (False, 0, True),
    }


def test_list_stage_handles_missing_folder(spark, tmp_path):
    assert [row.present for row in list_stage(spark, f"{tmp_path}/none").collect()] == [
        False
    ] * 4


def test_failure_before_commit_preserves_previous_version(spark, table):
    table.overwrite(create_key_value_df(spark, "(1, 'old')"))
    with stopped_before("things", 2):
        table.overwrite(create_key_value_df(spark, "(1, 'new')"))
    assert table.read().collect() == [(1, "old")]
    assert len(table.unused_folders()) == 1

    table.append(table.read().withColumn("key", F.lit(2)))
    assert sorted(table.read().collect()) == [(1, "old"), (2, "old")]


def test_recreating_table_clears_rows_and_metadata(spark, table):
    df = create_key_value_df(spark, "(1, 'a')")
    table.append(df, inputs=["first"])
    table.append(df, inputs=["second"], added=F.count("*"))
    assert (table.inputs(), table.properties()) == ({"first", "second"}, {"added": 1})
    table.create(df.schema)
    assert (table.inputs(), table.properties(), table.read().collect()) == (
        set(),
        {},
        [],
    )


def test_append_rejects_schema_mismatch(spark, table):
    table.append(create_key_value_df(spark, "(1, 'a')"))
    with pytest.raises(ValueError, match="holds"):
        table.append(create_key_value_df(spark, "('a', 1)"))


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, table):
    expected = {}
    for step in range(MAX_UPSERT_FOLDERS + 2):
        table.upsert(
            create_key_value_df(spark, f"({step // 2}, {step}), (null, {step})"),
            ["key"],
        )
        expected |= {step // 2: step, None: step}
    assert sorted(table.read().collect(), key=str) == sorted(
        spark.createDataFrame(expected.items(), "key int, value int").collect(), key=str
    )
    assert len(table.paths()) == 2


def test_overwrite_partitions_preserves_other_partitions(spark, table):
    initial_df = create_key_value_df(
        spark, f"(date'{JANUARY}', 1), (date'{FEBRUARY}', 1), (date'{MARCH}', 1)"
    )
    table.overwrite(initial_df, ["key"])
    january_path = table.partition_paths()[f"key={JANUARY}"]
    table.overwrite_partitions(
        create_key_value_df(spark, f"(date'{FEBRUARY}', 2)"), "key", [FEBRUARY, MARCH]
    )
    assert sorted(table.read().collect()) == [(JANUARY, 1), (FEBRUARY, 2)]
    assert january_path in table.paths()


def test_publishing_existing_version_fails(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_data_dir(scratch.materialize(spark.range(3)))
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(mock_spark)


def test_plain_parquet_readers_see_each_current_row_once(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/things")
    table.overwrite(create_key_value_df(spark, "(1, 'first'), (2, 'first')"), ["key"])
    with stopped_before("things", 2):
        table.overwrite(create_key_value_df(spark, "(1, 'lost')"), ["key"])
    table.overwrite(create_key_value_df(spark, "(1, 'second'), (2, 'second')"), ["key"])
    table.overwrite_partitions(create_key_value_df(spark, "(2, 'third')"), "key", [2])
    assert sorted(pq.read_table(table.path)["value"].to_pylist()) == ["second", "third"]
    assert spark.read.parquet(table.path).count() == 2
    assert table.unused_folders() == [f"{table.path}/_replaced"]
