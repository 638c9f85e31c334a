"""A path-compressed trie of ordered sets that supports batched similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from latebird.llm.batches import find_sorted

_MAX_CELLS = 32 * 2**20


class _Node:
    """A trie node: its incoming edge tokens, the sets that end at it, and its subtree's bounds."""

    def __init__(self, edge: np.ndarray, min_size: int, max_depth: int):
        self.edge = edge
        self.smallest = min_size
        self.deepest = max_depth
        self.children: dict[int, _Node] = {}
        self.members: list[int] = []


class SetTrie:
    """A trie that stores sets as ``paths`` of tokens in ascending order.

    A path may omit tokens that are unique to its set; ``sizes`` holds the full set sizes.
    """

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.branches: dict[int, _Node] = {}
        for member, path in enumerate(paths):
            self._insert(member, path, int(sizes[member]))

    def _insert(self, member: int, path: np.ndarray, size: int) -> None:
        children, suffix = self.branches, path
        while len(suffix):
            node = children.setdefault(int(suffix[0]), _Node(suffix, size, len(path)))
            mismatches = node.edge[: len(suffix)] != suffix[: len(node.edge)]
            prefix_len = int(mismatches.argmax()) or len(mismatches)
            if prefix_len < len(node.edge):
                split_node = children[int(suffix[0])] = _Node(
                    suffix[:prefix_len], node.smallest, node.deepest
                )
                node.edge = node.edge[prefix_len:]
                split_node.children[int(node.edge[0])] = node
                node = split_node
            node.smallest, node.deepest = min(node.smallest, size), max(
                node.deepest, len(path)
            )
            children = node.children
            suffix = suffix[prefix_len:]
        node.members.append(member)

    def similar(
        self, paths: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices with the probes that have Jaccard similarity >= ``threshold``.

        The overlap along an edge is computed once for all sets below it. A probe is pruned from a
        subtree when the remainder of its own path, or of the subtree's longest path, is too short
        to reach the threshold.
        """
        lengths = np.array([len(path) for path in paths])
        tokens, rows = np.unique(np.concatenate(paths), return_inverse=True)
        if len(tokens) * len(paths) > _MAX_CELLS and len(paths) > 1:
            mid = len(paths) // 2
            yield from self.similar(paths[:mid], sizes[:mid], threshold)
            for member, probes in self.similar(paths[mid:], sizes[mid:], threshold):
                yield member, probes + mid
            return

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        all_probes = np.arange(len(paths))
        columns = np.repeat(all_probes, lengths)
        incidence = np.zeros((len(tokens), len(paths)), np.uint8)
        incidence[rows, columns] = 1
        flat_indices = columns * len(tokens) + rows
        ends = np.cumsum(lengths)

        stack = [
            (node, 0, all_probes, np.zeros_like(all_probes))
            for node in self.branches.values()
        ]
        while stack:
            node, depth, probes, overlap = stack.pop()
            depth += len(node.edge)
            edge_matches = incidence[find_sorted(tokens, node.edge)[1]]
            overlap = (
                overlap
                + edge_matches.sum(0, np.min_scalar_type(len(edge_matches)))[probes]
            )
            next_token_index = np.searchsorted(tokens, node.edge[-1], "right")
            n_remaining = ends[probes] - np.searchsorted(
                flat_indices, probes * len(tokens) + next_token_index
            )
            max_overlap = overlap + np.minimum(n_remaining, node.deepest - depth)
            is_candidate = meets_threshold(max_overlap, sizes[probes] + node.smallest)
            probes, overlap = probes[is_candidate], overlap[is_candidate]
            if not len(probes):
                continue
            for member in node.members:
                yield member, probes[
                    meets_threshold(overlap, sizes[probes] + self.sizes[member])
                ]
            stack.extend(
                (child, depth, probes, overlap) for child in node.children.values()
            )
