"""Connected components from the edges found by each task, without shuffling all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    when,
    zeroifnull,
)

from latebird.llm.tables import checkpoint_and_free_shuffles

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def summarise_links(
    ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges between indices into ``ids`` to one ``LINK_SUMMARY_SCHEMA`` row per linked node.

    ``root`` is the representative of the node's component within these edges, which preserves
    connectivity. ``links`` is the node's weighted degree: the sum of its neighbours' ``weights``
    (their copy counts).
    """
    degrees = np.bincount(left, weights[right], len(ids)) + np.bincount(
        right, weights[left], len(ids)
    )
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    linked_indices = np.flatnonzero(degrees)
    columns = [
        ids[linked_indices],
        ids[roots[linked_indices]],
        degrees[linked_indices].astype(np.int64),
    ]
    return pa.record_batch(columns, ["node", "root", "links"])


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component_id``, the smallest node reachable over (node, root) edges.

    Component roots are omitted from the result. Each iteration makes every node's smallest
    neighbour its parent, redirects the other edges to the parents and halves the tree height,
    converging in O(log^2 n) iterations (Liu and Tarjan, 2019). Neighbours are only aggregated with
    ``min``, and both sides of each join are plain shuffles, so adaptive query execution can split
    partitions skewed by high-degree nodes.
    """
    edges = _canonicalize_edges(
        links.select(col("node").alias("a"), col("root").alias("b"))
    )
    while True:
        parents = checkpoint_and_free_shuffles(
            edges.groupBy("node").agg(F.min("smaller").alias("parent"))
        )
        neighbour_parents = parents.select(
            col("node").alias("smaller"), col("parent").alias("above")
        )
        is_parent_edge = col("smaller") == col("parent")
        updated_edges = checkpoint_and_free_shuffles(
            edges.join(parents, "node")
            .join(neighbour_parents, "smaller", "left")
            .select(
                when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
                coalesce("above", "smaller").alias("b"),
                (~is_parent_edge | col("above").isNotNull()).alias("changed"),
            )
        )
        if not updated_edges.agg(
            bool_or(col("changed") & (col("a") != col("b")))
        ).first()[0]:
            return parents.withColumnRenamed("parent", "component_id")
        edges = _canonicalize_edges(updated_edges)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("smaller")
    return edges.filter("a != b").select(*endpoints).distinct()


def with_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links``. Each node represents ``copies`` identical rows."""
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    joined_df = nodes.join(degrees, "node", "left").join(
        connected_components(summaries), "node", "left"
    )
    return joined_df.select(
        *nodes.columns,
        coalesce("component_id", "node").alias("component_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
