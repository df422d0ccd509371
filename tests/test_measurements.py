"""Tests that a job computes table statistics once and reuses them across joins."""

from uuid import uuid4

from pyspark.sql import functions as F

from simledger.primitives.intervals import (
    WindowIndex,
    max_segments_per_key,
    aggregate_window_segments,
)
from simledger.primitives.lookup import fits_broadcast, get_hot_keys, lookup_join
from simledger.sources.scratch import materialize, scratch_scope


def count_spark_jobs(spark, func) -> int:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def create_skewed_df(spark):
    return spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 4 > 0, 7, id) as key"
    )


def test_repeated_lookup_join_reuses_cached_hot_keys(scaled_out):
    fact_df = create_skewed_df(scaled_out)
    dim_df = scaled_out.range(10).toDF("key")
    assert (
        count_spark_jobs(scaled_out, lambda: lookup_join(fact_df, dim_df, ["key"])) > 0
    )
    assert (
        count_spark_jobs(
            scaled_out, lambda: lookup_join(fact_df, dim_df, ["key"], "anti")
        )
        == 0
    )
    assert lookup_join(fact_df, dim_df, ["key"]).count() == 22_503


def test_dimension_row_count_is_cached(spark):
    dim_df = materialize(spark.range(10))
    assert fits_broadcast(dim_df)
    assert count_spark_jobs(spark, lambda: fits_broadcast(dim_df)) == 0


def test_hot_keys_are_recomputed_after_scratch_cleanup(spark):
    fact_df = create_skewed_df(spark)
    for _ in range(2):
        with scratch_scope(spark):
            assert [row.key for row in get_hot_keys(fact_df, ["key"]).collect()] == [7]


def test_window_index_with_known_segment_bound_runs_no_spark_jobs(spark):
    nested_df = spark.range(20).selectExpr(
        "1 as key", "id as since", "100 - id as until", "1 as n"
    )
    segments_df = aggregate_window_segments(nested_df, ["key"], n=F.sum)

    def build_index():
        return WindowIndex(
            segments_df, ["key"], at_most=max_segments_per_key(nested_df, ["key"])
        )

    assert count_spark_jobs(spark, build_index) == 0
    assert segments_df.count() == max_segments_per_key(nested_df, ["key"]) == 39
