"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.operators.joins import skew_join
from wattmart.runtime import checkpoint_dataframe

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Disjoint-set forest over the node IDs in one task; the root of each set is its minimum ID."""

    def __init__(self, ids: np.ndarray):
        self._ids, self.places = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of nodes, given as indices from ``places``."""
        left = self._roots[left]
        right = self._roots[right]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        is_child = self._roots != np.arange(len(self._ids))
        return pa.record_batch(
            {"node": self._ids[is_child], "parent": self._ids[self._roots[is_child]]}
        )


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Reduce (``node``, ``parent``) edges to one per node, pointing to the minimum node ID in its component.

    That minimum node, the root, has no output row. Each iteration runs union-find within each partition and then
    applies pointer jumping, so even a long chain converges in a logarithmic number of iterations. To avoid skew,
    edges are partitioned by the larger node ID, never by the root that a large component shares.
    """
    edges_df = checkpoint_dataframe(edges_df.select("node", "parent"))
    while True:
        num_tasks = max(math.ceil(edges_df.count() / links_per_task), 1)
        edges_df = checkpoint_dataframe(
            edges_df.repartition(num_tasks, "node").mapInArrow(
                _union_partition_edges, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges_df):
            return edges_df.distinct()
        grandparents_df = (
            edges_df.groupBy("node")
            .agg(F.min("parent").alias("above"))
            .withColumnRenamed("node", "parent")
        )
        joined_df = skew_join(edges_df, grandparents_df, "parent")
        edges_df = checkpoint_dataframe(
            joined_df.select("node", F.coalesce("above", "parent").alias("parent"))
        )


def _union_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()], axis=1)
        for batch in batches
    ]
    if edge_arrays:
        union_find = UnionFind(np.concatenate(edge_arrays).ravel())
        union_find.join(union_find.places[::2], union_find.places[1::2])
        yield union_find.links()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node has exactly one distinct parent after adding a self-loop to each parent."""
    all_edges_df = edges_df.unionByName(
        edges_df.select(F.col("parent").alias("node"), "parent")
    )
    return (
        all_edges_df.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
