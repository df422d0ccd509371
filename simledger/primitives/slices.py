"""Split long per-key histories into consecutive time slices to mitigate skew.

Most keys have few rows and need no slicing. For skewed keys, the slice index is added to the join
key or window partition key, so that no single task processes the entire history.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions.clock import MIN_EPOCH_MICROS, MAX_EPOCH_MICROS
from simledger.primitives.lookup import lookup_join
from simledger.sources.scratch import materialize, measured_once

# Keys with more rows than this threshold are sliced.
LONG_HISTORY_SETTING = "spark.simledger.longHistoryRows"
LONG_HISTORY_ROWS = 256

# Target rows per thin slice. The slice count is capped to keep each key's boundary array small.
_THIN_SLICE_ROWS = 16
_MAX_THIN_SLICES = 16_384


def get_long_history_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(LONG_HISTORY_SETTING, str(LONG_HISTORY_ROWS)))


def find_long_histories(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the long-history threshold, with their row ``count``."""
    return (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_long_history_threshold(rows))
    )


@measured_once
def longest_history(rows: DataFrame, *keys: str) -> int:
    """Return the maximum row count of any key."""
    top_row = (
        rows.groupBy(*keys).count().orderBy(F.desc("count")).select("count").first()
    )
    return top_row[0] if top_row else 0


class TimeSlices:
    """Time slices for each long history, with boundaries at quantiles of its ``time_cols``.

    A history of n rows gets sqrt(n) slices, or more if ``thin`` is set. If no history is long,
    ``needed`` is false and the methods must not be called. Boundaries only affect how work is
    partitioned, so approximating them cannot change results. ``at_most`` is an optional upper
    bound on rows per key; if it is within the threshold, the row count is skipped.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *time_cols: str,
        thin: bool = False,
        at_most: float = math.inf,
    ):
        self._keys = keys
        threshold = get_long_history_threshold(rows)
        self.needed = at_most > threshold and longest_history(rows, *keys) > threshold
        if not self.needed:
            return
        max_rows = longest_history(rows, *keys)
        max_slices = math.isqrt(max_rows)
        num_slices = F.sqrt("count")
        if thin:
            max_slices = max(
                max_slices, min(max_rows // _THIN_SLICE_ROWS, _MAX_THIN_SLICES)
            )
            num_slices = F.greatest(
                num_slices,
                F.least(F.col("count") / _THIN_SLICE_ROWS, F.lit(max_slices)),
            )
        self._most = max_slices + 1
        slice_counts_df = find_long_histories(rows, keys).select(
            *keys, (F.floor(num_slices) + 1).alias("slices")
        )
        times_df = rows.select(*keys, F.explode(F.array(*time_cols)).alias("instant"))
        self._cuts = materialize(
            self._cut_points(lookup_join(times_df, materialize(slice_counts_df), keys))
        )

    def of_instants(
        self, rows: DataFrame, time_col: str, traffic: DataFrame | None = None
    ) -> DataFrame:
        """Add ``_slice``, the index of the slice containing each row's ``time_col``."""
        return self._locate(self._with_cuts(rows, traffic), time_col, "_slice").drop(
            "_cuts"
        )

    def of_windows(self, intervals_df: DataFrame, clip: bool = False) -> DataFrame:
        """Explode intervals into one row per overlapping ``_slice``, optionally clipped to it."""
        sliced_df = self._span(intervals_df).withColumn(
            "_slice", F.explode(F.sequence("_first", "_last"))
        )
        if clip:
            sliced_df = _clip_windows(sliced_df, F.col("_slice"), F.col("_slice") + 1)
        return sliced_df.select(*intervals_df.columns, "_slice")

    def aligned(self, intervals_df: DataFrame) -> DataFrame:
        """Split each interval into its two end slices and aligned blocks of 1, 2, 4... full slices.

        As in a segment tree, an interval needs at most two blocks of each size, and all intervals
        share a small set of blocks. Identical blocks can therefore be combined before slicing.
        """
        end_slices_sql = "array(_first, nullif(_last, _first))"
        blocks_sql = """array(if(_high - _low > 1 and _low % 2 = 0, _low + 1, null),
                        if(_high - _low > 1 and _high % 2 = 1, _high - 1, null))"""
        segments_df = (
            self._span(intervals_df)
            .withColumn(
                "_level",
                F.expr("explode(sequence(-1, length(bin(_last - _first)) - 1))"),
            )
            .withColumn("_length", F.expr("shiftleft(1, greatest(_level, 0))"))
            .selectExpr("*", "_first div _length as _low", "_last div _length as _high")
            .withColumn(
                "_run",
                F.expr(f"explode(if(_level < 0, {end_slices_sql}, {blocks_sql}))"),
            )
            .filter(F.isnotnull("_run"))
        )
        start_index = F.expr("int(_run * _length)")
        return _clip_windows(
            segments_df, start_index, start_index + F.col("_length")
        ).select(*intervals_df.columns)

    def _cut_points(self, times_df: DataFrame) -> DataFrame:
        probabilities = F.expr(
            f"array({', '.join(f'{i}d / {self._most}' for i in range(1, self._most))})"
        )
        quantiles_df = (
            times_df.filter(
                (F.col("instant") > MIN_EPOCH_MICROS)
                & (F.col("instant") < MAX_EPOCH_MICROS)
            )
            .groupBy(*self._keys, "slices")
            .agg(
                F.percentile_approx("instant", probabilities, 2 * self._most).alias(
                    "_cuts"
                )
            )
        )
        # The quantile count is sized for the longest history; shorter ones use every nth quantile.
        stride = F.floor(self._most / F.col("slices"))
        inner_boundaries = F.array_distinct(
            F.filter("_cuts", lambda _, i: (i + 1) % stride == 0)
        )
        boundaries = F.concat(
            F.array(F.lit(MIN_EPOCH_MICROS)),
            inner_boundaries,
            F.array(F.lit(MAX_EPOCH_MICROS)),
        )
        return quantiles_df.select(*self._keys, boundaries.alias("_cuts"))

    def _with_cuts(
        self, rows: DataFrame, traffic: DataFrame | None = None
    ) -> DataFrame:
        joined_df = lookup_join(rows, self._cuts, self._keys, "left", traffic=traffic)
        return joined_df.withColumn(
            "_cuts", F.coalesce("_cuts", F.lit([MIN_EPOCH_MICROS, MAX_EPOCH_MICROS]))
        )

    def _span(self, intervals_df: DataFrame) -> DataFrame:
        """Add the indexes of the ``_first`` and ``_last`` slices that each interval overlaps."""
        with_first_df = self._locate(self._with_cuts(intervals_df), "since", "_first")
        return self._locate(with_first_df, "until - 1", "_last")

    def _locate(self, rows: DataFrame, time_expr: str, output_col: str) -> DataFrame:
        """Add the index of the last boundary at or before ``time_expr``, using binary search.

        Each step is a separate projection, which keeps the search within Spark's codegen.
        """
        rows = rows.withColumn(output_col, F.lit(0))
        for bit in reversed(range(self._most.bit_length())):
            step_sql = f"if(get(_cuts, {output_col} + {1 << bit}) <= {time_expr}, {1 << bit}, 0)"
            rows = rows.withColumn(output_col, F.expr(f"{output_col} + {step_sql}"))
        return rows


def _clip_windows(
    intervals_df: DataFrame, start_index: Column, end_index: Column
) -> DataFrame:
    return intervals_df.withColumns(
        {
            "since": F.greatest("since", F.get("_cuts", start_index)),
            "until": F.least("until", F.get("_cuts", end_index)),
        }
    )
