"""Train Spark random forests with one pass per tree level over compact blocks of training rows.

Binning, sampling and the split criterion match ``RandomForestClassifier``. Spark's implementation
stores several objects per row, traverses every tree row by row, and shuffles one object per node
and partition. Here, tasks aggregate whole blocks and only the best splits are collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from latebird.models import class_counts
from latebird.models.class_counts import BinLayout, TreeLevel, gini
from latebird.models.forest_draws import ForestSampler, class_count
from latebird.models.growth import tasks_for
from latebird.models.histograms import Bins
from latebird.models.spark_trees import build_forest_model

# Each task holds one level's histograms for all trees, at 16 bytes per cell.
_MAX_CELLS = 2**24
# Approximate size of a random forest training row relative to a boosting row.
_ROW_SIZE = 2


@dataclass
class _Node:
    """A tree node and its class statistics. ``children`` are indices into the tree's node list."""

    classes: np.ndarray
    impurity: float = 0.0
    gain: float = -1.0
    feature: int = 0
    goes_left: np.ndarray | None = None
    children: tuple[int, ...] = ()

    @property
    def prediction(self) -> int:
        return int(self.classes.real.argmax())


def grow_forest(
    train_df: DataFrame, row_count: int, estimator: RandomForestClassifier
) -> RandomForestClassificationModel:
    """Train the same model as ``estimator.fit``.

    Falls back to ``estimator.fit`` for a single tree, or if one level's histograms would not fit
    in a task's memory.
    """
    num_classes = class_count(train_df)
    num_trees = estimator.getNumTrees()
    num_candidates = math.ceil(
        math.sqrt(train_df.schema["features"].metadata["ml_attr"]["num_attrs"])
    )
    max_active_nodes = num_trees * 2 ** (estimator.getMaxDepth() - 1)
    if (
        num_trees == 1
        or max_active_nodes * num_candidates * num_classes * estimator.getMaxBins()
        > _MAX_CELLS
    ):
        return estimator.fit(train_df)

    sampler = ForestSampler(train_df, estimator, num_classes)
    bins = sampler.bins
    min_leaf_rows = estimator.getMinInstancesPerNode()
    layout = BinLayout(
        bins.sizes, set(bins.thresholds), sampler.unordered, num_classes, min_leaf_rows
    )
    blocks_rdd = (
        sampler.rows()
        .mapInArrow(partial(class_counts.encode, layout), "block binary")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("turn", spark_partition_id() + (col("place") % 2**30).cast("int"))
        .repartitionById(tasks_for(_ROW_SIZE * row_count), "turn")
        .sortWithinPartitions("place")
        .select("block")
        .rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    try:
        forest = _grow(blocks_rdd, layout, sampler, num_trees, estimator.getMaxDepth())
    finally:
        blocks_rdd.unpersist()
    serialized_trees = [
        list(_serialize_nodes(_prune_tree(tree), bins)) for tree in forest
    ]
    return build_forest_model(
        train_df.sparkSession, estimator, serialized_trees, len(bins.sizes), num_classes
    )


def _grow(
    blocks_rdd: RDD,
    layout: BinLayout,
    sampler: ForestSampler,
    num_trees: int,
    max_depth: int,
) -> list[list[_Node]]:
    forest = [[_Node(np.zeros(layout.classes, complex))] for _ in range(num_trees)]
    frontier = [(tree_id, 0) for tree_id in range(num_trees)]
    # Run at least one pass, because even depth-0 trees need class statistics for the root.
    for depth in range(max(max_depth, 1)):
        candidates, frontier = sampler.candidates(frontier), []
        levels = {
            tree_id: _build_level(layout, depth, forest[tree_id], tree_candidates)
            for tree_id, tree_candidates in candidates.items()
        }
        splits_by_tree = _choose_splits(blocks_rdd, layout, levels)
        for tree_id, active_nodes in candidates.items():
            tree, (class_stats, splits) = forest[tree_id], splits_by_tree[tree_id]
            if not depth:
                tree[0] = _Node(class_stats, gini(class_stats.real))
            for node_id, (gain, feature, goes_left, child_stats) in zip(
                active_nodes, splits
            ):
                if gain <= 0 or not max_depth:
                    continue
                node, children = tree[node_id], (len(tree), len(tree) + 1)
                node.gain, node.feature, node.goes_left = gain, feature, goes_left
                node.children = children
                tree += map(_Node, child_stats, gini(child_stats.real.T).tolist())
                frontier += [
                    (tree_id, child) for child in children if _is_impure(tree[child])
                ]
        if not frontier:
            break
    return forest


def _is_impure(node: _Node) -> bool:
    return abs(node.impurity) >= np.finfo(float).eps


def _build_level(
    layout: BinLayout, depth: int, tree: list[_Node], candidates: dict[int, list]
) -> TreeLevel:
    next_nodes = np.empty((len(tree), layout.width), np.min_scalar_type(len(tree)))
    for node_id, node in enumerate(tree):
        next_nodes[node_id] = (
            np.where(node.goes_left, *node.children) if node.children else node_id
        )
    features = np.array([node.feature for node in tree])
    impurities = np.array([tree[node_id].impurity for node_id in candidates])
    candidate_features = np.array(list(candidates.values()))
    return TreeLevel(
        depth, features, next_nodes, list(candidates), candidate_features, impurities
    )


def _choose_splits(
    blocks_rdd: RDD, layout: BinLayout, levels: dict[int, TreeLevel]
) -> dict[int, tuple]:
    """Compute the best splits for the current level of each tree.

    Partial histograms are summed in a fixed order, so the splits do not depend on task timing.
    """
    num_partitions = min(len(levels), blocks_rdd.getNumPartitions())
    return (
        blocks_rdd.mapPartitionsWithIndex(
            partial(class_counts.count_classes, layout, levels)
        )
        .repartitionAndSortWithinPartitions(num_partitions, itemgetter(0))
        .mapPartitions(partial(class_counts.choose_splits, layout, levels))
        .collectAsMap()
    )


def _prune_tree(tree: list[_Node]) -> list[_Node]:
    """Prune splits whose two leaves predict the same class, from the bottom up."""
    for node in reversed(tree):
        if node.children:
            left, right = (tree[child] for child in node.children)
            if (
                not (left.children or right.children)
                and left.prediction == right.prediction
            ):
                node.children, node.gain = (), -1.0
    return tree


def _serialize_nodes(tree: list[_Node], bins: Bins) -> Iterator[tuple]:
    """Yield the nodes reachable from the root, renumbered, in Spark's saved model format."""
    reachable_nodes = [tree[0]]
    for node_id, node in enumerate(reachable_nodes):
        children, split = (-1, -1), (-1, (), -1)
        if node.children:
            children = (len(reachable_nodes), len(reachable_nodes) + 1)
            left_bins = np.flatnonzero(node.goes_left)
            reachable_nodes += [tree[child] for child in node.children]
            if node.feature in bins.thresholds:
                split = node.feature, [bins.thresholds[node.feature][left_bins[-1]]], -1
            else:
                split = node.feature, left_bins.tolist(), bins.sizes[node.feature]
        class_weights = node.classes.real.tolist()
        row_count = round(node.classes.imag.sum())
        yield node_id, node.prediction, node.impurity, class_weights, row_count, node.gain, *children, split
