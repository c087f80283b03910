"""Group near-duplicates into connected components without materializing every pairwise edge."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.skew import salted_join
from tallyhouse.workspace import materialize


class UnionFind:
    """Task-local union-find that reduces any number of edges to at most one per node."""

    def __init__(self, nodes: np.ndarray):
        self._names, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._names))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair of nodes, given as indices into the original ``nodes`` array."""
        left = self._numbers[left]
        right = self._numbers[right]
        while True:
            left = self._roots[left]
            right = self._roots[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest node in each input node's component."""
        return self._names[self._roots[self._numbers]]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest with one edge from each non-root node to its root."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return self._names[non_roots], self._names[self._roots[non_roots]]


def label_connected_components(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in each row's connected component.

    ``members_df`` has ``id`` and ``node`` columns and is read several times. Exact duplicates share
    a node, and ``edges_df`` (``a``, ``b``) connects nodes. The joins are salted because a single
    component may contain any fraction of the rows.
    """
    components_df = materialize(connected_components(edges_df))
    assigned_df = salted_join(members_df, components_df, "node", "id", "left")
    assigned_df = materialize(
        assigned_df.withColumn("component", coalesce("component", "node"))
    )
    component_stats_df = assigned_df.groupBy("component").agg(
        F.min("id").alias("component_id"), count("*").alias("members")
    )
    non_singletons_df = materialize(
        component_stats_df.filter("members > 1").drop("members")
    )
    labelled_df = salted_join(assigned_df, non_singletons_df, "component", "id", "left")
    return labelled_df.select(
        *members_df.columns, coalesce("component_id", "id").alias("component_id")
    )
