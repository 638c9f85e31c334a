"""Executor-side boosting code: bin rows once, then sum residuals by node, feature and bin.

Rows are stored in blocks of (codes, labels, margins, sum_squares). ``sum_squares`` holds the
block's sum of squared residuals per leaf of the latest tree. It is None for validation blocks,
which are scored but not trained on. Nodes are represented as bitmasks indexed by feature and bin,
with a bit set for each node the bin can reach. This module is pickled by value, so executors do
not need latebird installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from operator import add, iand

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from latebird.models.workers import passed, pick, prepare_worker

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]
# Residual sums and row counts by node and bin (all features concatenated), then sums of squares.
Sums = tuple[np.ndarray, ...]

SCORE_BINS = 4096

# With this many codes, the histograms for a few nodes still fit in the CPU cache.
_MAX_CODES = 4096
# Each block adds a fixed NumPy call overhead to every pass, regardless of its size.
_BATCHES_PER_BLOCK = 4


class Bins:
    """Feature bins: one per category, or one per threshold interval of a continuous feature.

    Several features are packed into one mixed-radix code, so a single addition updates them all.
    """

    def __init__(self, sizes: Sequence[int], thresholds: dict[int, np.ndarray]):
        self.sizes, self.thresholds = sizes, thresholds
        self.places: dict[int, tuple[int, int]] = {}
        self.code_counts: list[int] = []
        for feature, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
            eligible = (
                i
                for i, count in enumerate(self.code_counts)
                if count * size <= _MAX_CODES
            )
            group = next(eligible, len(self.code_counts))
            if group == len(self.code_counts):
                self.code_counts.append(1)
            self.places[feature] = group, self.code_counts[group]
            self.code_counts[group] *= size
        self.width = max(self.code_counts)
        self.code_type = np.min_scalar_type(self.width)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bin the features and serialize each chunk of batches as one row of codes and labels."""
        prepare_worker()
        for chunk in batched(batches, _BATCHES_PER_BLOCK):
            (batch,) = pa.Table.from_batches(chunk).combine_chunks().to_batches()
            values = np.asarray(batch["features"].flatten()).reshape(
                -1, len(self.sizes)
            )
            codes = np.zeros((len(self.code_counts), len(values)), self.code_type)
            for feature, (group, stride) in self.places.items():
                column = values[:, feature]
                if feature in self.thresholds:
                    column = np.searchsorted(self.thresholds[feature], column)
                codes[group] += (column * stride).astype(self.code_type)
            labels = np.asarray(batch["label"])
            yield pa.record_batch(
                {"codes": [codes.tobytes()], "labels": [labels.tobytes()]}
            )

    def block(self, label_dtype: type, row: tuple[bytes, bytes, bool]) -> Block:
        """Deserialize a row from ``encode`` and its holdout flag into a block with zero margins."""
        codes = np.frombuffer(row[0], self.code_type).reshape(len(self.code_counts), -1)
        labels = np.frombuffer(row[1]).astype(label_dtype)
        return codes, labels, np.zeros(len(labels)), None if row[2] else np.zeros(1)


def plain_labels(labels: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Return the labels as floats. The first tree fits them directly under either loss."""
    return labels.astype(float)


def log_loss_residuals(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of Spark's log loss, for labels of -1 and 1."""
    scaled_labels = (2 * labels).astype(float)
    odds = scaled_labels * margins
    np.exp(odds, out=odds)
    odds += 1
    scaled_labels *= 2
    return np.divide(scaled_labels, odds, out=odds)


def squared_error_residuals(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the squared error."""
    return 2 * (labels - margins)


def tally_errors(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the sum of squared errors and the row count."""
    return np.array([((margins - labels) ** 2).sum(), len(labels)])


def tally_classes(
    low: float, span: float, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Count negative and positive rows in equal-width bins over the range of possible margins."""
    bin_ids = np.rint((margins - low) * ((SCORE_BINS - 1) / (span or 1))).astype(
        np.intp
    )
    return np.bincount(
        bin_ids + SCORE_BINS * (labels > 0), minlength=2 * SCORE_BINS
    ).reshape(2, -1)


def sum_residuals(
    bins: Bins, residuals: Callable, masks: np.ndarray, blocks: Iterable[Block]
) -> Iterator[Sums]:
    """Yield the node histograms and the sums of squared residuals over all training blocks.

    Each cell is accumulated as a complex number, with the residual sum as the real part and the
    row count as the imaginary part. The result is packed tightly because exceeding a worker's
    64 KiB buffer slows down short passes.
    """
    prepare_worker()
    num_nodes = int(masks.max()).bit_length()
    lookups = _masks_by_code(bins, masks)
    code_hists = np.zeros((len(bins.code_counts), num_nodes * bins.width), complex)
    total_sum_squares = np.zeros(1)
    index_dtype = np.min_scalar_type(num_nodes * bins.width)
    for codes, labels, margins, sum_squares in blocks:
        if sum_squares is None:
            continue
        total_sum_squares = total_sum_squares + sum_squares
        if lookups:
            reached = _reached_node_mask(lookups, codes)
            row_ids = np.flatnonzero(reached != 0)
            labels = pick(labels, row_ids)
            margins = pick(margins, row_ids)
            offsets = (
                np.bitwise_count(pick(reached, row_ids) - 1).astype(index_dtype)
                * bins.width
            )
            codes = [pick(group, row_ids) + offsets for group in codes]
        values = residuals(labels, margins) + 1j
        for hist, indices in zip(code_hists, codes):
            np.add.at(hist, indices.astype(np.intp), values)

    feature_hists = []
    for feature, size in enumerate(bins.sizes):
        group, stride = bins.places[feature]
        hist = code_hists[group].reshape(num_nodes, -1)[:, : bins.code_counts[group]]
        feature_hists.append(
            np.einsum("nhbl->nb", hist.reshape(num_nodes, -1, size, stride))
        )
    hist = np.hstack(feature_hists)
    counts = hist.imag.astype(np.min_scalar_type(int(hist.imag.max())))
    yield hist.real.copy(), counts, total_sum_squares


def aggregate_train_and_validation(
    agg_fn: Callable, tally: Callable, blocks: Iterable[Block]
) -> Iterator[Sums]:
    """Yield one tuple of the training aggregates followed by the validation statistics."""
    validation_stats = 0

    def accumulate_validation_stats() -> Iterator[Block]:
        nonlocal validation_stats
        for block in blocks:
            _, labels, margins, sum_squares = block
            if sum_squares is None:
                validation_stats += tally(labels, margins)
            yield block

    (train_sums,) = agg_fn(accumulate_validation_stats())
    yield *train_sums, validation_stats


def sum_level(
    bins: Bins, residuals: Callable, tally: Callable | None, blocks: Iterable[Block]
) -> Iterator[Sums]:
    """Yield aggregates for the nodes passed to the job, plus any validation stats for a root."""
    masks, is_root = passed()
    agg_fn = partial(sum_residuals, bins, residuals, masks)
    return (
        aggregate_train_and_validation(agg_fn, tally, blocks)
        if tally and is_root
        else agg_fn(blocks)
    )


def merge(one: Sums, other: Sums) -> Sums:
    """Merge two partial aggregates, upcasting the counts to avoid overflow."""
    return (
        one[0] + other[0],
        one[1].astype(np.uint64) + other[1],
        *map(add, one[2:], other[2:]),
    )


def unpack_histograms(bins: Bins, totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Unpack histograms into a complex array indexed by node, feature and bin."""
    is_valid_bin = np.arange(max(bins.sizes)) < np.array(bins.sizes)[:, None]
    hists = np.zeros((len(totals), *is_valid_bin.shape), complex)
    hists[:, is_valid_bin] = totals + 1j * counts.astype(float)
    return hists


def add_tree(
    bins: Bins,
    residuals: Callable,
    masks: np.ndarray,
    steps: np.ndarray,
    blocks: Iterable[Block],
) -> Iterator[Block]:
    """Update each row's margin by adding its leaf's weighted prediction from ``steps``."""
    prepare_worker()
    lookups = _masks_by_code(bins, masks)
    for codes, labels, margins, sum_squares in blocks:
        reached = (
            _reached_node_mask(lookups, codes)
            if lookups
            else np.ones(len(labels), masks.dtype)
        )
        leaf_ids = np.bitwise_count(reached - 1).astype(np.intp)
        if sum_squares is not None:
            sum_squares = np.bincount(
                leaf_ids, residuals(labels, margins) ** 2, len(steps)
            )
        yield codes, labels, margins + pick(steps, leaf_ids), sum_squares


def _masks_by_code(bins: Bins, masks: np.ndarray) -> dict[int, np.ndarray]:
    """Build a code-to-bitmask lookup table for each feature group that excludes any node."""
    lookups = {}
    all_nodes = np.bitwise_or.reduce(masks, axis=None)
    for feature, (group, stride) in bins.places.items():
        feature_masks = masks[feature, : bins.sizes[feature]]
        if (feature_masks != all_nodes).any():
            lookup = lookups.setdefault(
                group, np.full(bins.code_counts[group], all_nodes)
            )
            lookup.reshape(-1, len(feature_masks), stride)[:] &= feature_masks[:, None]
    return lookups


def _reached_node_mask(lookups: dict[int, np.ndarray], codes: np.ndarray) -> np.ndarray:
    return reduce(
        iand, (pick(lookup, codes[group]) for group, lookup in lookups.items())
    )
