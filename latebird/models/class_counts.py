"""Executor-side random forest training: build class histograms and select the best splits.

Rows are stored in blocks of (bins, labels, weights, sample counts), where the sample counts give
each row's bootstrap multiplicity per tree. Histograms count classes by tree, node, feature and bin.
Each cell is a complex number: the real part is the total weight and the imaginary part is the row
count. This module is pickled by value, so executors do not need latebird installed.
"""

import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from latebird.models.workers import pick, prepare_worker

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sparse histogram: ((tree ID, task ID), (bitmap of non-empty cells, values of those cells)).
Counts = tuple[tuple[int, int], tuple[np.ndarray, np.ndarray]]
# (gain, feature index, mask of the bins that go left, class statistics of both children).
Split = tuple[float, int, np.ndarray, np.ndarray]

_BATCHES_PER_BLOCK = 3


class BinLayout:
    """Per-feature bin counts and the order in which splits are evaluated.

    ``numeric`` features keep their bin order, and ``unordered`` features evaluate every subset of
    their categories. For all other features, the categories are ranked at each node.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        numeric: set[int],
        unordered: set[int],
        num_classes: int,
        min_leaf_rows: int,
    ):
        self.sizes = sizes
        self.numbers = numeric
        self.unordered = unordered
        self.classes = num_classes
        self.min_leaf_rows = min_leaf_rows
        self.width = max(sizes)


class TreeLevel:
    """Row routing tables and candidate split features for the active nodes of one tree.

    For each node, ``features`` holds its split feature and ``next_nodes`` maps each bin to a child.
    A leaf maps to itself. ``candidates`` and ``impurities`` are aligned with ``active_nodes``.
    """

    def __init__(
        self,
        depth: int,
        features: np.ndarray,
        next_nodes: np.ndarray,
        active_nodes: Sequence[int],
        candidates: np.ndarray,
        impurities: np.ndarray,
    ):
        self.depth = depth
        self.features = features
        self.onward = next_nodes
        self.candidates = candidates.T.copy()
        self.impurities = impurities
        # Rows in finalized leaves are counted in an extra, unused slot.
        self.slots = np.full(len(features), len(active_nodes))
        self.slots[active_nodes] = range(len(active_nodes))

    def blank(self, layout: BinLayout) -> np.ndarray:
        """Return a zeroed histogram indexed by candidate feature, node slot, class and bin."""
        num_candidates, num_nodes = self.candidates.shape
        return np.zeros(
            (num_candidates, num_nodes + 1, layout.classes, layout.width), complex
        )


def encode(
    layout: BinLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each group of batches of bagged rows into a single row holding a pickled block."""
    prepare_worker()
    for batch_group in batched(batches, _BATCHES_PER_BLOCK):
        (batch,) = pa.Table.from_batches(batch_group).combine_chunks().to_batches()
        sample_counts = np.asarray(batch["draws"].flatten()).reshape(len(batch), -1)
        block = (
            np.asarray(batch["bins"].flatten()).astype(
                np.min_scalar_type(layout.width)
            ),
            np.asarray(batch["label"]).astype(np.min_scalar_type(layout.classes)),
            np.array(batch["weight"]),
            sample_counts.astype(np.min_scalar_type(sample_counts.max())).T.copy(),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def count_classes(
    layout: BinLayout,
    levels: dict[int, TreeLevel],
    task: int,
    blocks: Iterable[tuple[bytes]],
) -> Iterator[Counts]:
    """Yield this partition's sparse class histogram for the active nodes of each tree."""
    prepare_worker()
    histograms = {tree_id: level.blank(layout) for tree_id, level in levels.items()}
    for (block,) in blocks:
        bins, labels, weights, sample_counts = pickle.loads(block)
        class_offsets = labels * np.intp(layout.width)
        row_stats = weights + 1j
        for tree_id, level in levels.items():
            row_indices = np.flatnonzero(sample_counts[tree_id] != 0)
            row_offsets = row_indices * len(layout.sizes)
            node_ids = 0
            for _ in range(level.depth):
                row_bins = pick(bins, row_offsets + pick(level.features, node_ids))
                node_ids = pick(
                    level.onward, node_ids * np.intp(layout.width) + row_bins
                ).astype(np.intp)
            slots = pick(level.slots, node_ids)
            cell_offsets = slots * (layout.classes * layout.width) + pick(
                class_offsets, row_indices
            )
            sampled_stats = pick(row_stats, row_indices) * pick(
                sample_counts[tree_id], row_indices
            )
            for candidate_histogram, features in zip(
                histograms[tree_id], level.candidates
            ):
                histogram = np.zeros(candidate_histogram.size, complex)
                row_bins = pick(bins, row_offsets + features.take(slots, mode="clip"))
                np.add.at(histogram, cell_offsets + row_bins, sampled_stats)
                candidate_histogram += histogram.reshape(candidate_histogram.shape)
    for tree_id in levels:
        histogram = histograms.pop(tree_id)
        is_nonempty = histogram.imag > 0
        yield (tree_id, task), (np.packbits(is_nonempty), histogram[is_nonempty])


def choose_splits(
    layout: BinLayout, levels: dict[int, TreeLevel], counts: Iterable[Counts]
) -> Iterator[tuple[int, tuple[np.ndarray, list[Split]]]]:
    """Merge partial histograms, which must be sorted by key, and select the best splits.

    For each tree, yield the class statistics of its first active node and the best split of every
    active node.
    """
    prepare_worker()
    for tree_id, partial_counts in groupby(counts, lambda entry: entry[0][0]):
        histogram = levels[tree_id].blank(layout)
        for _, (bitmap, values) in partial_counts:
            histogram.reshape(-1)[
                np.flatnonzero(np.unpackbits(bitmap).view(bool))
            ] += values
        yield tree_id, (
            histogram[0, 0].sum(axis=1),
            _best_splits(layout, levels[tree_id], histogram),
        )


def gini(class_weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity over the first (class) axis, or 0 where the total weight is 0."""
    total_weight = sum(class_weights)
    impurity = (total_weight != 0) * 1.0
    divisor = total_weight + (total_weight == 0)
    for weight in class_weights:
        impurity = impurity - np.square(weight / divisor)
    return impurity


def _best_splits(
    layout: BinLayout, level: TreeLevel, histogram: np.ndarray
) -> list[Split]:
    """Return the highest-gain split for each active node.

    Ties go to the first candidate. A node that cannot be split gets a gain of at most 0.
    """
    shape = level.candidates.shape
    gains = np.zeros(shape)
    goes_left = np.zeros((*shape, layout.width), bool)
    child_stats = np.zeros((*shape, 2, layout.classes), complex)
    impurities = (
        level.impurities if level.depth else gini(histogram[0, :1].real.sum(axis=2).T)
    )
    for feature in np.unique(level.candidates):
        if (num_bins := layout.sizes[feature]) < 2:
            continue
        candidate_indices, slots = np.nonzero(level.candidates == feature)
        bin_stats = histogram[candidate_indices, slots, :, :num_bins].swapaxes(0, 1)
        if feature in layout.unordered:
            subsets = (
                np.arange(1, 2 ** (num_bins - 1))[:, None] >> np.arange(num_bins) & 1
            )
            left_stats = np.einsum("cnb,sb->cns", bin_stats, subsets)
            total_stats = bin_stats.sum(axis=2, keepdims=True)
        else:
            bin_order = _ranks(layout, feature, bin_stats.real).argsort(kind="stable")
            cumulative_stats = np.take_along_axis(
                bin_stats, bin_order[None], axis=2
            ).cumsum(axis=2)
            left_stats = cumulative_stats[..., :-1]
            total_stats = cumulative_stats[..., -1:]
        split_stats = np.stack([left_stats, total_stats - left_stats])
        split_gains = _gains(layout, impurities[slots, None], *split_stats)
        node_indices = np.arange(len(slots))
        best_split = split_gains.argmax(axis=1)
        gains[candidate_indices, slots] = split_gains[node_indices, best_split]
        child_stats[candidate_indices, slots] = split_stats[
            :, :, node_indices, best_split
        ].transpose(2, 0, 1)
        goes_left[candidate_indices, slots, :num_bins] = (
            subsets[best_split]
            if feature in layout.unordered
            else bin_order.argsort() <= best_split[:, None]
        )
    best_indices = gains.argmax(axis=0), np.arange(shape[1])
    features = level.candidates[best_indices].tolist()
    return list(
        zip(
            gains[best_indices].tolist(),
            features,
            goes_left[best_indices],
            child_stats[best_indices],
        )
    )


def _ranks(layout: BinLayout, feature: int, class_weights: np.ndarray) -> np.ndarray:
    if feature in layout.numbers:
        return np.zeros(class_weights.shape[1:])
    sort_keys = gini(class_weights) if layout.classes > 2 else class_weights[-1]
    return np.where(sum(class_weights) != 0, sort_keys, np.inf)


def _gains(
    layout: BinLayout, parent_impurity: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    total_weight = sum(left.real) + sum(right.real)
    gains = parent_impurity
    is_valid = total_weight > 0
    for child in (left, right):
        gains = gains - sum(child.real) / np.where(
            total_weight > 0, total_weight, 1
        ) * gini(child.real)
        is_valid &= sum(child.imag) >= layout.min_leaf_rows
    return np.where(is_valid, gains, 0)
