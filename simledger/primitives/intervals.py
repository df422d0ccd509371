"""Range joins and aggregations over validity windows.

A window is a half-open interval [``since``, ``until``), stored as two epoch microsecond columns.
Most keys have few windows, so an equi-join with a range predicate is the best plan. That plan is
quadratic for keys with a long history, so those histories are split into time slices and the
slice is added to the join key.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions.clock import MAX_EPOCH_MICROS
from simledger.primitives.lookup import join_on, lookup_join
from simledger.primitives.rows import all_not_null, union_by_name
from simledger.primitives.slices import (
    TimeSlices,
    get_long_history_threshold,
    longest_history,
)
from simledger.sources.scratch import materialize

# A key uses a regular join if its pair count is within this multiple of the long-history threshold.
_PAIRS_PER_HISTORY_ROW = 4


def as_windows(
    df: DataFrame, since: Column, until: Column, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` and a validity window, dropping empty windows. A null end is unbounded."""
    until = F.coalesce(until, F.lit(MAX_EPOCH_MICROS))
    return df.select(*columns, since.alias("since"), until.alias("until")).filter(
        "since < until"
    )


class WindowIndex:
    """A reusable index of validity windows for point-in-time joins.

    Pass columns as ``sums`` if only their totals over a fact's matches are needed. Long histories
    are then pre-aggregated, so each fact joins to a few subtotals instead of every window that
    contains its timestamp. ``at_most`` is a known upper bound on the number of windows per key.
    """

    def __init__(
        self,
        windows: DataFrame,
        keys: Sequence[str],
        sums: Sequence[str] = (),
        at_most: float = math.inf,
    ):
        self._slices = TimeSlices(windows, keys, "since", "until", at_most=at_most)
        if self._slices.needed and sums:
            windows = materialize(
                aggregate_window_segments(windows, keys, **dict.fromkeys(sums, F.sum))
            )
            self._slices = TimeSlices(windows, keys, "since", "until")
        if self._slices.needed:
            windows = materialize(self._slices.of_windows(windows))
            keys = [*keys, "_slice"]
        self._windows, self._keys = windows, keys

    def join(
        self,
        facts: DataFrame,
        time_col: str,
        how: str = "inner",
        traffic: DataFrame | None = None,
    ) -> DataFrame:
        """Join each fact to the windows that match its key and contain its ``time_col`` value.

        See ``lookup_join`` for ``how`` and ``traffic``. Null keys and timestamps never match.
        """
        if self._slices.needed:
            facts = self._slices.of_instants(facts, time_col, traffic)
            traffic = (
                None if traffic is None else self._slices.of_instants(traffic, time_col)
            )
        in_window = (F.col("since") <= F.col(time_col)) & (
            F.col(time_col) < F.col("until")
        )
        joined = lookup_join(
            facts, self._windows, self._keys, how, where=in_window, traffic=traffic
        )
        return joined.drop("_slice")


def find_large_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the skewed keys that produce too many row pairs for a regular join.

    ``crowded`` flags keys that are skewed on both sides: even the smaller side's row count exceeds
    the square root of the long-history threshold (more than 16 rows by default).
    """
    all_keys = union_by_name(
        [left.select(*keys, F.lit(True).alias("_is_left")), right.select(*keys)]
    )
    n_left = F.count("_is_left")
    n_right = F.count("*") - F.count("_is_left")
    threshold = get_long_history_threshold(left)
    return (
        all_keys.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(n_left.alias("_n_left"), n_right.alias("_n_right"))
        .filter(
            F.col("_n_left").cast("double") * F.col("_n_right")
            > _PAIRS_PER_HISTORY_ROW * threshold
        )
        .withColumn("crowded", F.least("_n_left", "_n_right") > math.sqrt(threshold))
    )


def _assign_join_cells(
    df: DataFrame,
    large_keys: DataFrame,
    keys: Sequence[str],
    count_col: str,
    other_count_col: str,
) -> DataFrame:
    """Add the salt column ``_cell``, dropping rows whose key is flagged ``crowded``.

    Rows on a key's larger side hash to one bucket; rows on its smaller side are replicated to all.
    """
    n_buckets, n_other_buckets = (
        F.coalesce(F.ceil(F.col(name) / get_long_history_threshold(df)), F.lit(1))
        for name in (count_col, other_count_col)
    )
    salt = F.pmod(F.xxhash64(*df.columns), n_buckets)
    return (
        lookup_join(df, large_keys, keys, "left")
        .filter("crowded is not true")
        .select(
            *df.columns,
            F.explode(F.sequence(salt, salt + n_other_buckets - 1)).alias("_cell"),
        )
    )


def intersect_windows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    reduce_overlap: Callable[[DataFrame, DataFrame], Sequence[DataFrame]] | None = None,
) -> DataFrame:
    """Join overlapping left and right windows by key, and return each pair's intersection.

    Most keys have few pairs and use a regular join. Keys skewed on one side are salted, with the
    smaller side replicated to every bucket. Keys skewed on both sides use point-in-time joins
    instead, after the optional ``reduce_overlap`` callback is applied to their windows.
    """
    renames = {"since": "_other_since", "until": "_other_until"}
    overlap = F.expr("since < _other_until and _other_since < until")
    large_keys = find_large_join_keys(left, right, keys)
    hot_pairs = []
    if not large_keys.isEmpty():
        large_keys = materialize(large_keys)
        if not (hot_keys := large_keys.filter("crowded").select(*keys)).isEmpty():
            hot_left, hot_right = (
                materialize(lookup_join(side, hot_keys, keys, "semi"))
                for side in (left, right)
            )
            if reduce_overlap:
                hot_left, hot_right = map(
                    materialize, reduce_overlap(hot_left, hot_right)
                )
            # Two windows overlap if and only if one of them starts inside the other.
            starts_in_left = WindowIndex(hot_left, keys).join(
                hot_right.withColumnsRenamed(renames), "_other_since"
            )
            starts_in_right = WindowIndex(hot_right, keys).join(
                hot_left.withColumnsRenamed(renames), "_other_since"
            )
            hot_pairs = [starts_in_left, starts_in_right.filter("since < _other_since")]
        left = _assign_join_cells(left, large_keys, keys, "_n_left", "_n_right")
        right = _assign_join_cells(right, large_keys, keys, "_n_right", "_n_left")
        keys = [*keys, "_cell"]
    regular_pairs = join_on(
        left, right.withColumnsRenamed(renames), keys, where=overlap
    )
    pairs = union_by_name([*hot_pairs, regular_pairs.drop("_cell")])
    return pairs.withColumns(
        {
            "since": F.greatest("since", "_other_since"),
            "until": F.least("until", "_other_until"),
        }
    ).drop(*renames.values())


def aggregate_window_segments(
    windows: DataFrame, keys: Sequence[str], **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Split each key's timeline at window boundaries, and aggregate the windows in each segment.

    ``agg_funcs`` maps column names to ``F.min``, ``F.max`` or ``F.sum``. The result has one row per
    key, segment and combination of the remaining columns; a key's segments don't overlap.
    """
    extra_cols = windows.drop(*keys, *agg_funcs, "since", "until").columns

    def aggregate_by(df: DataFrame, by: Sequence[str]) -> DataFrame:
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        ]
        return df.groupBy(*by, "since", "until", *extra_cols).agg(*aggregates)

    slices = TimeSlices(windows, keys, "since", "until", thin=True)
    group_cols = [*keys, "_slice"] if slices.needed else list(keys)
    if slices.needed:
        aligned_windows = materialize(aggregate_by(slices.aligned(windows), keys))
        windows = aggregate_by(
            slices.of_windows(aligned_windows, clip=True), group_cols
        )

    # Each group is now a short history or one slice of a long one, so collect_set stays bounded.
    window_spec = Window.partitionBy(*group_cols)
    boundaries = F.array_union(
        F.collect_set("since").over(window_spec),
        F.collect_set("until").over(window_spec),
    )
    start_pos = F.array_position("_ends", F.col("since")).cast("int")
    n_segments = F.array_position("_ends", F.col("until")).cast("int") - start_pos
    segments = F.arrays_zip(
        F.slice("_ends", start_pos, n_segments),
        F.slice("_ends", start_pos + 1, n_segments),
    )
    segmented = windows.withColumn("_ends", F.sort_array(boundaries)).select(
        *group_cols, *extra_cols, *agg_funcs, F.inline(segments).alias("since", "until")
    )
    return aggregate_by(segmented, group_cols).drop("_slice")


def max_segments_per_key(windows: DataFrame, keys: Sequence[str]) -> int:
    """Return an upper bound on the segments per key produced by ``aggregate_window_segments``.

    The bound is derived from a count that the aggregation computes anyway.
    """
    return 2 * longest_history(windows, *keys) - 1
