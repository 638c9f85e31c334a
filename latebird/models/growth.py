"""Resumable training of Spark gradient-boosted tree (GBT) models.

Binning, loss functions and the split criterion match ``GBTClassifier`` and ``GBTRegressor``. Those
estimators retrain from scratch to add rounds, hold one object per row and shuffle once per tree
level. Here each level is a single aggregation over cached blocks of all training rows, and only
its histograms are collected. Validation rows are scored in the same passes, so early stopping
takes effect without training any extra trees.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from latebird.models import histograms
from latebird.models.spark_trees import Node, build_gbt_model, tree_weight
from latebird.models.workers import passing, pickled_once, promptly

# Each leaf takes one bit of a 64-bit mask, which limits the tree depth.
MAX_DEPTH = 6

# Task startup costs about as much as aggregating this many rows.
_MIN_ROWS_PER_TASK = 350_000
_MAX_ROWS_PER_TASK = 4_000_000
_MAX_SMALL_TASKS = 24
# The first few tasks start in parallel even on a small cluster, so they pay off with fewer rows.
_FIRST_TASKS = 6
_ROWS_PER_FIRST_TASK = 80_000
_MAX_COLLECTED_TASKS = 128
_TREES_PER_CHECKPOINT = 10
# Gains within this relative tolerance differ only by rounding error and count as ties.
_TIE_TOLERANCE = 1e-10

Scores = Sequence[float | None]
_ByNode = dict[int, np.ndarray]


class BoostingRun:
    """Incremental GBT trainer that tracks the trees trained so far and each row's current margin.

    Input rows need ``features`` and ``label`` columns. If given, ``validation`` is scored after
    every tree, using AUC for a classifier and negative mean squared error for a regressor.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        estimator: GBTClassifier | GBTRegressor,
        bins: histograms.Bins,
        validation: DataFrame | None = None,
    ):
        self._spark = rows.sparkSession
        self._learner = estimator
        self._bins = bins
        self._trees: list[list[Node]] = []
        self._scores: list[float | None] = []
        self._margin_range = np.zeros(2)
        if isinstance(estimator, GBTClassifier):
            self._kind = GBTClassificationModel
            self._loss = histograms.log_loss_residuals
            label, label_dtype = _signed_label(), np.int8
        else:
            self._kind = GBTRegressionModel
            self._loss = histograms.squared_error_residuals
            label, label_dtype = col("label"), np.float64

        self._all_bins = np.ones((len(self._bins.sizes), max(self._bins.sizes)), bool)
        self._tasks = tasks_for(row_count)
        self._blocks: RDD | None = None
        self._sums: RDD | None = None
        self._checkpoint: str | None = None
        blocks = self._encode(rows, label, held_out=False)
        if validation is not None:
            blocks = blocks.union(self._encode(validation, label, held_out=True))
        self._move_to(
            blocks.repartitionById(self._tasks, "turn")
            .sortWithinPartitions("held_out", "place")
            .rdd.map(partial(self._bins.block, label_dtype))
        )

    def model(
        self, num_rounds: int, should_stop: Callable[[Scores], bool] | None = None
    ) -> Model:
        """Return a model with the first ``num_rounds`` trees, training only the missing ones.

        ``should_stop`` receives the validation scores after each new tree. If it returns True,
        training stops early and the model ends at that tree.
        """
        while len(self._trees) < num_rounds:
            self._grow_tree()
            if should_stop and should_stop(self._scores):
                num_rounds = len(self._trees)
        estimator = self._learner.setMaxIter(num_rounds)
        trees = self._trees[:num_rounds]
        return build_gbt_model(
            self._spark, self._kind, estimator, trees, len(self._bins.sizes)
        )

    def close(self) -> None:
        """Release the cache and checkpoint. Models stay usable, but training cannot resume."""
        self._blocks.unpersist()
        self._replace_checkpoint(None)

    @property
    def _residuals(self) -> Callable:
        return pickled_once(self._loss if self._trees else histograms.plain_labels)

    def _encode(self, rows: DataFrame, label: Column, held_out: bool) -> DataFrame:
        """Bin rows into blocks, with IDs for even partitioning and a fixed summation order."""
        return (
            rows.select(
                vector_to_array("features").alias("features"), label.alias("label")
            )
            .mapInArrow(self._bins.encode, "codes binary, labels binary")
            .withColumns(
                {"held_out": lit(held_out), "place": monotonically_increasing_id()}
            )
            .withColumn(
                "turn", spark_partition_id() + (col("place") % 2**30).cast("int")
            )
        )

    def _grow_tree(self) -> None:
        tree, frontier = [_node_from_cell(self._root[0].sum())], {0: self._root}
        # For each current leaf, a (feature, bin) mask of the bins that lead to it.
        bin_masks = {0: self._all_bins}
        for remaining_depth in reversed(range(self._learner.getMaxDepth())):
            parents = {
                node_id: hist
                for node_id, hist in frontier.items()
                if self._split(tree, bin_masks, node_id, hist)
            }
            if not (parents and remaining_depth):
                break
            frontier = self._child_histograms(tree, bin_masks, parents)

        leaves = [tree[i] for i in bin_masks]
        masks = _pack_bitmasks(list(bin_masks.values()))
        deltas = tree_weight(self._learner, len(self._trees)) * np.array(
            [n.mean for n in leaves]
        )
        updated_blocks = self._map(histograms.add_tree, masks, deltas)
        self._trees.append(tree)
        self._margin_range += deltas.min(), deltas.max()
        stats_fn, score_fn = self._measure()
        leaf_sum_squares, validation_stats = self._move_to(updated_blocks, stats_fn)
        self._scores.append(
            score_fn(*validation_stats) if np.any(validation_stats) else None
        )
        for leaf, sum_squares in zip(leaves, leaf_sum_squares):
            leaf.squares = sum_squares
        for node in reversed(tree):
            node.squares += sum(tree[child].squares for child in node.children)

    def _measure(self) -> tuple[Callable, Callable]:
        """Return the functions that compute validation statistics in tasks and score them."""
        if self._kind is GBTRegressionModel:
            return (
                histograms.tally_errors,
                lambda sum_squares, count: -sum_squares / count,
            )
        min_margin, max_margin = self._margin_range
        return (
            partial(histograms.tally_classes, min_margin, max_margin - min_margin),
            _auc,
        )

    def _split(
        self, tree: list[Node], bin_masks: _ByNode, node_id: int, hist: np.ndarray
    ) -> bool:
        """Split a node to maximize variance reduction, and return whether it was split.

        Ties go to the first feature. Categories are ordered by mean residual, and those with no
        rows go to the right child.
        """
        bins, node = self._bins, tree[node_id]
        with np.errstate(divide="ignore", invalid="ignore"):
            sort_keys = np.where(hist.imag > 0, hist.real / hist.imag, np.inf)
            sort_keys[list(bins.thresholds)] = 0
            order = sort_keys.argsort(kind="stable")
            left = np.take_along_axis(hist, order, axis=1).cumsum(axis=1)
            right = left[:, -1:] - left
            mean_diffs = left.real / left.imag - right.real / right.imag
            gains = left.imag * right.imag * (mean_diffs / node.rows) ** 2
        gains[
            np.minimum(left.imag, right.imag) < self._learner.getMinInstancesPerNode()
        ] = 0
        if gains.max() <= np.finfo(float).eps:
            return False

        best = divmod(
            int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))), gains.shape[1]
        )
        feature, split_index = best
        left_bins = np.sort(order[feature, : split_index + 1])
        if feature in bins.thresholds:
            node.split = feature, [bins.thresholds[feature][split_index]], -1
        else:
            node.split = feature, left_bins.tolist(), bins.sizes[feature]
        node.gain, node.children = gains[best], (len(tree), len(tree) + 1)
        tree += [_node_from_cell(left[best]), _node_from_cell(right[best])]
        goes_left = np.zeros(hist.shape[1], bool)
        goes_left[left_bins] = True
        for child, branch_mask in zip(node.children, (goes_left, ~goes_left)):
            bin_masks[child] = bin_masks[node_id].copy()
            bin_masks[child][feature] &= branch_mask
        del bin_masks[node_id]
        return True

    def _child_histograms(
        self, tree: list[Node], bin_masks: _ByNode, parents: _ByNode
    ) -> _ByNode:
        """Aggregate each parent's smaller child and derive its sibling by histogram subtraction."""
        siblings = [
            sorted(tree[parent].children, key=lambda n: tree[n].rows)
            for parent in parents
        ]
        smaller_hists, _ = self._sum([bin_masks[smaller] for smaller, _ in siblings])
        children = {}
        for parent_hist, (smaller, larger), hist in zip(
            parents.values(), siblings, smaller_hists
        ):
            children |= {smaller: hist, larger: parent_hist - hist}
        return children

    def _map(self, func: Callable, *args: object) -> RDD:
        partition_fn = partial(pickled_once(func), self._bins, self._residuals, *args)
        return self._blocks.mapPartitions(partial(pickled_once(promptly), partition_fn))

    def _sum(
        self, bin_masks: list[np.ndarray], is_root: bool = False
    ) -> histograms.Sums:
        with passing(self._sums.context, (_pack_bitmasks(bin_masks), is_root)):
            if self._tasks <= _MAX_COLLECTED_TASKS:
                totals, counts, *extra_stats = reduce(
                    histograms.merge, self._sums.collect()
                )
            else:
                totals, counts, *extra_stats = self._sums.treeReduce(histograms.merge)
        return histograms.unpack_histograms(self._bins, totals, counts), *extra_stats

    def _move_to(
        self, blocks: RDD, stats_fn: Callable | None = None
    ) -> list[np.ndarray]:
        """Replace the cached blocks and compute the next root histogram in the same pass.

        Return the sums of squared residuals and any validation statistics.
        """
        previous, self._blocks = self._blocks, blocks.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        if should_checkpoint := len(self._trees) % _TREES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        # Reuse one RDD for all levels of a tree, since building it takes a fifth of a short pass.
        self._sums = self._map(histograms.sum_level, stats_fn)
        (self._root,), *extra_stats = self._sum([self._all_bins], is_root=True)
        if previous is not None:
            previous.unpersist()
        if should_checkpoint:
            self._replace_checkpoint(blocks.getCheckpointFile())
        return extra_stats

    def _replace_checkpoint(self, checkpoint_path: str | None) -> None:
        """Track a new checkpoint and delete this run's previous one, keeping one copy on disk."""
        if self._checkpoint:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._checkpoint)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
        self._checkpoint = checkpoint_path


def tasks_for(rows: int) -> int:
    """Return the number of tasks to use for a histogram aggregation over this many rows."""
    amortized_tasks = min(rows / _MIN_ROWS_PER_TASK, _MAX_SMALL_TASKS)
    initial_tasks = min(rows / _ROWS_PER_FIRST_TASK, _FIRST_TASKS)
    return math.ceil(max(initial_tasks, amortized_tasks, rows / _MAX_ROWS_PER_TASK, 1))


def _auc(negatives: np.ndarray, positives: np.ndarray) -> float | None:
    pairs = float(negatives.sum()) * float(positives.sum())
    return (
        (positives * (negatives.cumsum() - negatives / 2)).sum() / pairs
        if pairs
        else None
    )


def _pack_bitmasks(bin_masks: list[np.ndarray]) -> np.ndarray:
    dtype = np.min_scalar_type(2 ** len(bin_masks) - 1)
    return sum(mask.astype(dtype) << bit for bit, mask in enumerate(bin_masks))


def _node_from_cell(cell: complex) -> Node:
    return Node(rows=round(cell.imag), total=float(cell.real))


def _signed_label() -> Column:
    label = col("label")
    label_error = raise_error(concat(lit("Labels must be 0 or 1, but got "), label))
    return when(label.isin(0, 1), 2 * label - 1).otherwise(label_error)
