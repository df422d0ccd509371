"""Cluster near-duplicate pairs into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from simledger.llm.tasks import Batches, map_batches
from simledger.primitives.graphs import connected_components
from simledger.sources.scratch import materialize

# Edge limit for a single task (16 MB). Larger graphs use distributed contraction, which gives the
# same result.
MAX_TASK_LINKS = 1_000_000


def find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, given 0-based edges ``a``-``b``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its component's lowest node, ``root``.

    Root nodes do not get a row of their own.
    """
    edges = materialize(edges.select("a", "b"))
    if edges.count() > MAX_TASK_LINKS:
        return connected_components(edges)
    return materialize(
        map_batches(edges.coalesce(1), _find_partition_roots, "node long, root long")
    )


def _find_partition_roots(batches: Batches) -> Iterator[dict]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
