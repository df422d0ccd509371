"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree recursively splits a label's vectors at the median of a random projection until the
leaves are small. Vectors close to a split are assigned to both children. Vectors that share a leaf
in any tree are compared by exact cosine similarity, and matching pairs (links) are merged into
connected components.

Only a compact sketch of each vector is shuffled to its leaves. Sketches give a lower bound on
distance, so full vectors are shuffled only to leaves where they may have a neighbor. This pruning
never drops a link.

Identical vectors are indexed once. A cluster whose spread is within the link distance is never
split: it remains one large leaf and is compared in tiles (pairs of blocks) across many tasks. Links
are counted and merged within each tile rather than emitted as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.llm.arrays import to_binary_array, flatten_strings, to_list_array
from simledger.llm.components import find_connected_components, find_component_roots
from simledger.llm.tasks import Batches, map_batches, prepare_task_schema
from simledger.primitives.lookup import lookup_join
from simledger.primitives.rows import shuffle_partitions, union_by_name
from simledger.sources.scratch import materialize

_LEVELS_PER_PASS = 4
_LEAF_MEMBER_SCHEMA = "id long, node long, size long"
_TILE_RESULT_SCHEMA = "id long, n_links long, root long"

# A sketch stores one byte for every fourth component. Short vectors use a smaller stride.
_SKETCH_STRIDE, _MIN_SKETCH_BYTES = 4, 16
# Multiplied by sqrt(sketch length), this scales a typical component to about 127 / 4.
_SKETCH_SCALE = 64


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the spill tree forest.

    ``spill`` is the margin around a split within which a vector is assigned to both children, in
    standard deviations of a random unit vector's projection. With the defaults, one level separates
    a pair with cosine similarity 0.98 about 3% of the time among unrelated vectors, and about 11%
    of the time in the narrowest splittable node. Deep forests use more than ``n_trees`` trees so
    that expected recall reaches ``min_recall`` even in such nodes.
    """

    n_trees: int = 8
    leaf_size: int = 512
    spill: float = 0.05
    seed: int = 0
    min_recall: float = 0.99

    @property
    def block_size(self) -> int:
        """Target number of points per block. Larger leaves are compared block by block."""
        return 2 * self.leaf_size

    def trees_needed(self, depth: float, link_distance: float) -> int:
        """Return the number of trees needed to reach ``min_recall``.

        Assumes each level's projections are normally distributed with the narrowest splittable
        spread.
        """
        if not depth or not link_distance:
            return self.n_trees
        normal = NormalDist()
        band = 2 * self.spill / link_distance
        # A pair is separated if the median lies between them and both are outside the spill margin.
        mean_gap = 2 * link_distance * (normal.pdf(band) - band * normal.cdf(-band))
        density = normal.pdf(0) * normal.inv_cdf(0.75) / max(link_distance, self.spill)
        miss_rate = 1 - (1 - mean_gap * density) ** depth
        if miss_rate**self.n_trees <= 1 - self.min_recall:
            return self.n_trees
        return math.ceil(math.log(1 - self.min_recall, miss_rate))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (lowest connected id) and ``kept`` per ``vec_id``.

    Embeddings are compared in double precision, and only if they have the same ``label`` and
    length. A row has no links if its label is null or its vector is null, empty, all zeros or has a
    null or non-finite component. Rows with a null id are dropped. For duplicate ids, the row with
    the lowest (label, embedding) is used.
    """
    vectors = _deduplicate_by_id(embeddings).withColumn(
        "digest", F.when(_is_comparable(), _vector_digest())
    )
    id_digests = materialize(vectors.select("id", "digest"))
    points = materialize(
        vectors.filter("digest is not null")
        .groupBy("digest", "label", "embedding")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    leaves = _prune_leaves(
        _assign_leaves(points, forest, min_cosine), forest, min_cosine
    )
    matches = materialize(_compare_leaves(points, leaves, forest, min_cosine))
    roots = find_connected_components(
        matches.filter("id != root").selectExpr("id as a", "root as b").distinct()
    )
    digest_results = materialize(
        points.join(
            matches.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(roots.toDF("id", "root"), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) as n_links",
            "coalesce(root, id) as root",
        )
    )
    return lookup_join(id_digests, digest_results, ["digest"], "left").selectExpr(
        "id as vec_id",
        "coalesce(n_links, 0) as n_links",
        "coalesce(root, id) as component_id",
        "coalesce(root, id) = id as kept",
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one label and vector per ``id``. Vectors are shuffled only if duplicate ids exist."""
    with_id = embeddings.filter("vec_id is not null")
    vectors = with_id.select(
        F.col("vec_id").cast("long").alias("id"), "label", "embedding"
    )
    if vectors.groupBy("id").count().filter("count > 1").isEmpty():
        return vectors
    deduplicated = vectors.groupBy("id").agg(
        F.min(F.struct("label", "embedding")).alias("lowest")
    )
    return materialize(deduplicated.select("id", "lowest.*"))


def _is_comparable() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _vector_digest() -> Column:
    hashes = (F.xxhash64(F.lit(seed), "label", "embedding") for seed in (0, 1))
    return F.concat_ws(":", *map(F.hex, hashes))


def _max_link_distance(min_cosine: float) -> float:
    """Return the maximum Euclidean distance between linked unit vectors.

    This is also the typical gap between such a pair's random projections.
    """
    return math.sqrt(max(2 - 2 * min_cosine, 0))


def _assign_leaves(
    points: DataFrame, forest: ForestConfig, min_cosine: float
) -> DataFrame:
    """Return each point's ``id`` and ``sketch`` with the ``node`` and ``size`` of its leaves.

    Each pass grows all trees by several levels. A projection splits a node only if a quarter of its
    points lie far enough from the median on each side: beyond the spill margin, so that every split
    makes progress, and beyond the link distance, so that few linked pairs are separated.
    """
    depth = math.log(max(points.count() / forest.leaf_size, 1), 2 / (1 + forest.spill))
    n_levels = _LEVELS_PER_PASS * (math.ceil(depth / _LEVELS_PER_PASS) + 1)
    link_distance = _max_link_distance(min_cosine)
    forest = replace(forest, n_trees=forest.trees_needed(depth, link_distance))
    assignments = map_batches(
        points.select(
            "id", F.xxhash64("label", F.size("embedding")).alias("space"), "embedding"
        ),
        partial(_project, forest=forest, n_levels=n_levels),
        "id long, space long, tree int, sketch binary, ahead array<float>",
    ).select("id", "sketch", F.xxhash64("space", "tree").alias("node"), "ahead")

    leaves = []
    while True:
        assignments = materialize(assignments)
        nodes = materialize(_plan_splits(assignments, forest, link_distance))
        assignments = lookup_join(assignments, nodes, ["node"])
        leaves.append(
            assignments.filter("size(splits) = 0").select(
                "id", "sketch", "node", "size"
            )
        )
        if nodes.filter("size(splits) > 0").isEmpty():
            return union_by_name(leaves).filter("size > 1")
        assignments = assignments.filter("size(splits) > 0").select(
            "id",
            "sketch",
            F.explode(_child_nodes(forest.spill)).alias("node"),
            F.slice("ahead", _LEVELS_PER_PASS + 1, n_levels).alias("ahead"),
        )


def _plan_splits(
    assignments: DataFrame, forest: ForestConfig, link_distance: float
) -> DataFrame:
    """Return the ``size`` and this pass's ``splits`` (level and quartiles) for each ``node``."""
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            F.percentile_approx(F.get("ahead", level), [0.25, 0.5, 0.75], 200).alias(
                "quartiles"
            ),
        )
        for level in range(_LEVELS_PER_PASS)
    ]

    def is_valid_split(split: Column) -> Column:
        q1, median, q3 = (split["quartiles"][i] for i in range(3))
        return F.least(median - q1, q3 - median) > max(forest.spill, link_distance)

    max_splits = F.greatest(
        F.ceil(F.log2(F.col("size") / forest.leaf_size)), F.lit(0)
    ).cast("int")
    nodes = assignments.groupBy("node").agg(
        F.count("*").alias("size"), F.array(*levels).alias("splits")
    )
    return nodes.withColumn(
        "splits", F.slice(F.filter("splits", is_valid_split), 1, max_splits)
    )


def _child_nodes(spill: float) -> Column:
    """Return the nodes a point is assigned to after applying its current node's splits."""

    def apply_split(nodes: Column, split: Column) -> Column:
        offset = F.col("ahead")[split["level"]] - split["quartiles"][1]

        def select_children(node: Column) -> Column:
            left = F.when(offset <= spill, F.xxhash64(node, F.lit(0)))
            right = F.when(offset >= -spill, F.xxhash64(node, F.lit(1)))
            return F.array_compact(F.array(left, right))

        return F.flatten(F.transform(nodes, select_children))

    return F.aggregate("splits", F.array("node"), apply_split)


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix of L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_sketches(unit_vectors: np.ndarray) -> pa.Array:
    """Subsample the components of each unit vector and quantize them to int8."""
    sampled = unit_vectors[
        :, :: np.clip(unit_vectors.shape[1] // _MIN_SKETCH_BYTES, 1, _SKETCH_STRIDE)
    ]
    width = sampled.shape[1]
    codes = (
        np.rint(sampled * _SKETCH_SCALE * math.sqrt(width))
        .clip(-127, 127)
        .astype(np.int8)
    )
    return to_binary_array(codes.ravel(), np.arange(0, codes.size + 1, width))


def may_have_neighbor(sketches: pa.Array, min_cosine: float) -> np.ndarray:
    """Return a mask that is false only for vectors that cannot reach ``min_cosine`` with any other.

    Dropping or clipping components never increases a distance, and rounding adds at most 1 to each
    component's difference.
    """
    codes = (
        flatten_strings(sketches)[0]
        .view(np.int8)
        .reshape(len(sketches), -1)
        .astype(np.float64)
    )
    max_rms_diff = _SKETCH_SCALE * _max_link_distance(min_cosine) + 1
    squared_norms = (codes**2).sum(axis=1)
    scores = codes @ codes.T - squared_norms / 2
    np.fill_diagonal(scores, -np.inf)
    return squared_norms - 2 * scores.max(axis=1) <= codes.shape[1] * max_rms_diff**2


def _project(batches: Batches, forest: ForestConfig, n_levels: int) -> Iterator[dict]:
    """Yield the sketch and per-level random projections for each point and tree."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            points = batch.filter(lengths == length)
            rng = np.random.default_rng(forest.seed)
            directions = rng.standard_normal((length, forest.n_trees * n_levels))
            unit_vectors = _normalize_vectors(points["embedding"])
            projections = (unit_vectors @ directions).astype(np.float32).ravel()
            yield {
                "id": np.repeat(points["id"].to_numpy(), forest.n_trees),
                "space": np.repeat(points["space"].to_numpy(), forest.n_trees),
                "tree": np.tile(np.arange(forest.n_trees), len(points)),
                "sketch": build_sketches(unit_vectors).take(
                    np.repeat(np.arange(len(points)), forest.n_trees)
                ),
                "ahead": to_list_array(
                    projections, np.arange(0, len(projections) + 1, n_levels)
                ),
            }


def _prune_leaves(
    leaves: DataFrame, forest: ForestConfig, min_cosine: float
) -> DataFrame:
    """Drop points that cannot have a neighbor in their leaf. Oversized leaves are not pruned."""
    schema = prepare_task_schema(leaves, _LEAF_MEMBER_SCHEMA)

    def prune_leaf(leaf: pa.Table) -> pa.Table:
        is_candidate = may_have_neighbor(leaf["sketch"].combine_chunks(), min_cosine)
        return leaf.select(schema.names).filter(is_candidate).cast(schema)

    is_oversized = F.col("size") > forest.block_size
    small_leaves = leaves.filter(~is_oversized).repartition(
        shuffle_partitions(leaves), "node"
    )
    pruned = small_leaves.groupBy("node").applyInArrow(prune_leaf, _LEAF_MEMBER_SCHEMA)
    return pruned.unionByName(leaves.filter(is_oversized).drop("sketch"))


def _compare_leaves(
    points: DataFrame, leaves: DataFrame, forest: ForestConfig, min_cosine: float
) -> DataFrame:
    """Return each linked point's link count and lowest connected id within each tile."""
    point_leaves = leaves.groupBy("id").agg(
        F.collect_list(F.struct("node", "size")).alias("homes")
    )
    n_blocks = F.ceil(F.col("size") / forest.block_size)
    tiles = (
        points.join(materialize(point_leaves), "id")
        .select(
            "id",
            "copies",
            "embedding",
            F.col("homes.node").alias("nodes"),
            F.inline("homes"),
        )
        .withColumn("block", F.pmod(F.xxhash64("id"), n_blocks))
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("size", "partner")
    )
    schema = prepare_task_schema(tiles, _TILE_RESULT_SCHEMA)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(_find_tile_links(tile, min_cosine), schema)

    tile_key = ["node", "low", "high"]
    repartitioned = tiles.repartition(shuffle_partitions(tiles), *tile_key)
    return repartitioned.groupBy(*tile_key).applyInArrow(
        compare_tile, _TILE_RESULT_SCHEMA
    )


def _find_tile_links(table: pa.Table, min_cosine: float) -> dict:
    (tile,) = table.sort_by("id").combine_chunks().to_batches()
    node, low, high = (tile[name][0].as_py() for name in ("node", "low", "high"))
    ids, copies, blocks = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    unit_vectors = _normalize_vectors(tile["embedding"])
    rows = np.flatnonzero(blocks == low)
    columns = np.flatnonzero(blocks == high)
    a, b = np.nonzero(unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine)
    a, b = rows[a], columns[b]
    if low == high:
        a, b = a[a < b], b[a < b]

    # Count a pair that shares several leaves only in the leaf with the lowest node id.
    point_indices = tile["nodes"].value_parent_indices().to_numpy()
    nodes = tile["nodes"].flatten()
    nodes = nodes.to_numpy()
    for lower_node in np.unique(nodes[(nodes < node) & np.isin(point_indices, a)]):
        in_lower_node = (
            np.bincount(point_indices[nodes == lower_node], minlength=len(ids)) > 0
        )
        keep_mask = ~(in_lower_node[a] & in_lower_node[b])
        a, b = a[keep_mask], b[keep_mask]

    n_links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    linked = n_links > 0
    roots = ids[find_component_roots(len(ids), a, b)]
    return {
        "id": ids[linked],
        "n_links": n_links[linked].astype(np.int64),
        "root": roots[linked],
    }
