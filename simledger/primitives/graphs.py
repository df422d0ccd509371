"""Graph traversal to any depth, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.primitives.lookup import lookup_join
from simledger.sources.scratch import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and depth (``steps``) in a forest of (``node``, ``parent``) rows.

    Roots have no row of their own. Uses pointer jumping: each iteration points every node at its
    ancestor's ancestor.
    """
    paths = materialize(
        parents.selectExpr("node", "parent as root", "1L as steps", "true as moving")
    )
    while not paths.filter("moving").isEmpty():
        ancestor_paths = paths.selectExpr(
            "node as root", "root as further", "steps as more"
        )
        extended_paths = lookup_join(
            paths, ancestor_paths, ["root"], "left"
        ).selectExpr(
            "node",
            "coalesce(further, root) as root",
            "steps + coalesce(more, 0) as steps",
            # If the ancestor's path is shorter than this node's, it has already reached the root.
            "more = steps as moving",
        )
        paths = materialize(extended_paths)
    return paths.select("node", "root", "steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node, ``root``.

    Edges (``a``, ``b``) are undirected, and roots have no row of their own. Each iteration links
    every node to its minimum neighbour and contracts the resulting trees; any two iterations at
    least halve a component's size.
    """
    components = edges.selectExpr("a as node", "b as root").limit(0)
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parents).drop("steps")
        components = materialize(
            _replace_with_roots(components, "root", roots).unionByName(roots)
        )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", roots), "b", roots
        )
        edges = materialize(_normalize_edges(contracted))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) as a", "least(a, b) as b")
        .distinct()
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    joined = lookup_join(df, roots.toDF(column, "_new"), [column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
