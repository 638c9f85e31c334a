"""Vectorized leaf lookup across all trees of an ensemble, for batch scoring on executors.

Each leaf is one bit of a bitmask. Every feature value maps to a mask of reachable leaves, and
intersecting a row's masks gives exactly one leaf per tree. This module is pickled by value and
shipped with the tasks.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from latebird.models.workers import pick, prepare_worker

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITS_PER_WORD = 32
# Keep chunks small enough to fit in the CPU cache.
_WORDS_PER_CHUNK = 40_000


class Leaves:
    """Bitmask index of an ensemble's leaves. Nodes must be in Spark's saved format, sorted by ID.

    Each leaf stores its weighted prediction, or its class probabilities if ``use_class_probs``.
    """

    def __init__(
        self,
        trees: Sequence[list[dict]],
        weights: Sequence[float],
        use_class_probs: bool,
    ):
        thresholds, cardinalities = {}, {}
        for split in (
            node["split"] for tree in trees for node in tree if node["leftChild"] >= 0
        ):
            feature = split["featureIndex"]
            if split["numCategories"] < 0:
                thresholds.setdefault(feature, set()).update(
                    split["leftCategoriesOrThreshold"]
                )
            else:
                cardinalities[feature] = split["numCategories"]
        self._thresholds = {
            feature: np.array(sorted(cuts)) for feature, cuts in thresholds.items()
        }
        num_bins = cardinalities | {
            feature: len(cuts) + 1 for feature, cuts in thresholds.items()
        }

        words_per_tree = [len(tree) // 2 // _BITS_PER_WORD + 1 for tree in trees]
        self._last_words = np.cumsum(words_per_tree) - 1
        self._allowed = {
            feature: np.full(
                (size, sum(words_per_tree)), 2**_BITS_PER_WORD - 1, np.uint32
            )
            for feature, size in num_bins.items()
        }
        num_outputs = len(trees[0][0]["impurityStats"]) if use_class_probs else 1
        # A word with no bits set indexes the zero padding after its leaf values.
        self._values = np.zeros((num_outputs, sum(words_per_tree), _BITS_PER_WORD + 1))
        self.lowest, self.highest = np.zeros((2, len(trees)))
        for tree_id, (tree, weight) in enumerate(zip(trees, weights)):
            first_word = int(self._last_words[tree_id]) + 1 - words_per_tree[tree_id]
            leaves = self._enter(tree, 0, first_word * _BITS_PER_WORD)
            if use_class_probs:
                values = np.array([leaf["impurityStats"] for leaf in leaves])
                totals = values.sum(axis=1, keepdims=True)
                values /= np.where(totals > 0, totals, 1)
            else:
                values = weight * np.array([[leaf["prediction"]] for leaf in leaves])
            word, bit = np.divmod(np.arange(len(leaves)), _BITS_PER_WORD)
            self._values[:, first_word + word, bit] = values.T
            self.lowest[tree_id], self.highest[tree_id] = values.min(), values.max()

    def totals(self, features: pa.Array) -> pa.Array:
        """Return the sum of leaf values over all trees for each feature vector."""
        sums = np.zeros((len(features), len(self._values)))
        for row_slice, leaf_indices in self._find(features):
            for output, values in enumerate(self._values):
                sums[row_slice, output] = pick(values, leaf_indices).sum(axis=1)
        offsets = np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    def margins(self, features: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and its margins after every boosting round."""
        for row_slice, leaf_indices in self._find(features):
            cumulative_sums = pick(self._values[0], leaf_indices).cumsum(axis=1)
            yield row_slice, cumulative_sums.take(self._last_words, axis=1, mode="clip")

    def _find(self, features: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        if not len(features):
            return
        prepare_worker()
        columns = np.asarray(features.flatten()).reshape(len(features), -1).T
        bin_ids = {
            feature: (
                np.searchsorted(self._thresholds[feature], columns[feature])
                if feature in self._thresholds
                else columns[feature].astype(np.intp)
            )
            for feature in self._allowed
        }
        offsets = np.arange(self._values.shape[1]) * (_BITS_PER_WORD + 1)
        chunk_size = _WORDS_PER_CHUNK // len(offsets) + 1
        for start in range(0, len(features), chunk_size):
            chunk = slice(start, min(start + chunk_size, len(features)))
            words = np.full(
                (chunk.stop - start, len(offsets)), 2**_BITS_PER_WORD - 1, np.uint32
            )
            for feature, leaf_masks in self._allowed.items():
                words &= leaf_masks.take(bin_ids[feature][chunk], axis=0)
            # Padding bits after a tree's last leaf stay set, so take the lowest set bit.
            yield chunk, offsets + np.bitwise_count(~words & (words - 1))

    def _enter(self, tree: list[dict], node_id: int, first_bit: int) -> list[dict]:
        """Assign bits to a subtree's leaves from ``first_bit`` on; return the leaves in order."""
        node = tree[node_id]
        if node["leftChild"] < 0:
            return [node]
        left = self._enter(tree, node["leftChild"], first_bit)
        right = self._enter(tree, node["rightChild"], first_bit + len(left))
        feature = node["split"]["featureIndex"]
        rule = node["split"]["leftCategoriesOrThreshold"]
        leaf_masks = self._allowed[feature]
        goes_left = np.zeros(len(leaf_masks), bool)
        if feature in self._thresholds:
            goes_left[:-1] = self._thresholds[feature] <= rule[0]
        else:
            goes_left[np.array(rule, np.intp)] = True
        _clear_leaf_bits(leaf_masks, ~goes_left, first_bit, len(left))
        _clear_leaf_bits(leaf_masks, goes_left, first_bit + len(left), len(right))
        return left + right


def _clear_leaf_bits(
    leaf_masks: np.ndarray, bins: np.ndarray, first_bit: int, count: int
) -> None:
    word, shift = divmod(first_bit, _BITS_PER_WORD)
    bits = (2**count - 1) << shift
    while bits:
        leaf_masks[bins, word] &= ~bits % 2**_BITS_PER_WORD
        word, bits = word + 1, bits >> _BITS_PER_WORD
