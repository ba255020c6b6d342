"""Find connected components without listing all edges of a dense group or collecting its nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.operators.graphs import connected_components
from lakegauge.operators.joins import lookup_join


class UnionFind:
    """Union-find over the nodes of one task. Reduces any number of edges to one per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of nodes at the given positions."""
        left = self._roots[self._ranks[left]]
        right = self._roots[self._ranks[right]]
        while (disjoint := left != right).any():
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def roots(self) -> np.ndarray:
        """Return the smallest node in the component of each input node."""
        return self._nodes[self._roots[self._ranks]]


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest ``first_id`` in the connected component of each ``node``.

    Edges between ``src`` and ``dst`` are undirected. Isolated nodes are excluded from the search.
    """
    components = connected_components(edges.filter("src != dst"))
    first_ids = components.join(nodes.select("node", "first_id"), "node")
    component_ids = first_ids.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup_join(components, component_ids, ["component"], "inner").drop(
        "component"
    )
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "first_id"))
