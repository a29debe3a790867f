"""Connected components of near-duplicates, merged within each task and then across the corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchdex.operators.graph import connected_components
from pitchdex.operators.joins import skew_aware_join
from pitchdex.sources.scratch import materialize


class UnionFind:
    """Union-find over the rows of a task. Reduces any number of edges to at most one per row."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each non-root row to its root, preserving the components."""
        rows = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return rows, self._roots[rows]


def min_per_component(nodes: DataFrame, edges: DataFrame, value: Column) -> DataFrame:
    """Return (node, leader, smallest) per non-isolated node, with its component's min `value`."""
    components = connected_components(edges)
    members = materialize(
        nodes.select("node", value.alias("own")).join(components.join_side, "node")
    )
    component_mins = members.groupBy("leader").agg(F.min("own").alias("smallest"))
    return skew_aware_join(members, component_mins, "leader").select(
        "node", "leader", "smallest"
    )
