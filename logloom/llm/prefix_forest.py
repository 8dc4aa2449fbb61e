"""LSH Forest search over one segment of vectors (Bawa et al., 2005).

Each tree is a sorted array of the vectors' 64-bit hashes, so hashes that share a prefix with a query form
a contiguous range. A search descends to the longest prefix matched in any tree, then ascends all trees
synchronously, one bit at a time, until the ranges contain enough entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HASH_BITS = 64

# Masks of the bits that follow a prefix, indexed by prefix length (depth).
_SUFFIX_MASKS = np.array(
    [(1 << HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)


class PrefixForest:
    """An LSH Forest over ``hashes``, an unsigned array with one row per vector and one column per tree."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._vectors = np.argsort(np.ascontiguousarray(hashes.T), axis=1)
        self._trees = np.take_along_axis(hashes.T, self._vectors, axis=1)

    def candidates(
        self, queries: np.ndarray, entry_threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield the distinct candidate vector indices for each query.

        Candidates come from the deepest level with more than ``entry_threshold`` entries across all trees.
        """
        num_vectors, num_trees = self._hashes.shape
        for starts, ends in zip(*self._ascend(queries, entry_threshold)):
            lengths = ends - starts
            offsets = (
                starts
                + num_vectors * np.arange(num_trees)
                - (np.cumsum(lengths) - lengths)
            )
            is_candidate = np.zeros(num_vectors, bool)
            is_candidate[
                self._vectors.take(
                    np.repeat(offsets, lengths) + np.arange(lengths.sum())
                )
            ] = True
            yield np.flatnonzero(is_candidate)

    def entries_to_reach(
        self, queries: np.ndarray, vector_indices: np.ndarray
    ) -> np.ndarray:
        """Return the minimum entry threshold that makes each vector a candidate for its paired query."""
        depths = _common_prefix_length(queries, self._hashes[vector_indices]).max(
            axis=1
        )
        starts, ends = self._spans(queries, np.minimum(depths + 1, HASH_BITS))
        return np.where(depths < HASH_BITS, (ends - starts).sum(axis=1), 0)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest prefix match in any tree.

        The trees are sorted, so only the entries adjacent to the insertion point need checking.
        """
        depths = np.zeros(len(queries), int)
        for tree, hashes in zip(self._trees, queries.T):
            insertion_points = np.searchsorted(tree, hashes)
            for neighbours in (insertion_points - 1, insertion_points):
                depths = np.maximum(
                    depths,
                    _common_prefix_length(hashes, tree.take(neighbours, mode="clip")),
                )
        return depths

    def _ascend(
        self, queries: np.ndarray, entry_threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        depths = self._descend(queries)
        starts, ends = np.zeros((2, *queries.shape), int)
        active = np.arange(len(queries))
        while len(active):
            starts[active], ends[active] = self._spans(queries[active], depths[active])
            needs_more_entries = (ends[active] - starts[active]).sum(
                axis=1
            ) <= entry_threshold
            active = active[needs_more_entries & (depths[active] > 0)]
            depths[active] -= 1
        return starts, ends

    def _spans(
        self, queries: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of the prefix matches at ``depths``, per query and tree."""
        suffix_masks = _SUFFIX_MASKS[depths]
        starts, ends = np.zeros((2, *queries.shape), int)
        for tree_index, (tree, hashes) in enumerate(zip(self._trees, queries.T)):
            starts[:, tree_index] = np.searchsorted(
                tree, hashes & ~suffix_masks, "left"
            )
            ends[:, tree_index] = np.searchsorted(tree, hashes | suffix_masks, "right")
        return starts, ends


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return HASH_BITS - np.searchsorted(_SUFFIX_MASKS[::-1], left ^ right)
