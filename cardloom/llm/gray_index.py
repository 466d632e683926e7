"""A hierarchical index of 64-bit fingerprints in Gray code order (after Tang et al., EDBT 2015).

Fingerprints adjacent in Gray code order share many bits. Each node covers a few consecutive children and stores the
bits common to all its fingerprints, excluding those stored by its ancestors. A search accumulates Hamming distance
along its path, so no bit is compared twice, and prunes a subtree once the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cardloom.llm.arrays import concat_ranges, find_runs

FAN_OUT = 4
# Search paths processed per batch. Bounds memory usage regardless of how many matches are found.
_PATHS_AT_ONCE = 1 << 16


class _Level(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray
    first_leaf: np.ndarray
    first_child: np.ndarray | None = None
    children: np.ndarray | None = None


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each fingerprint in reflected Gray code order."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """Index of unsigned fingerprints with one tree per cell. ``leaves`` holds the fingerprints in index order."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), cells))
        self.leaves = fingerprints[order]
        widths = find_runs(cells[order])[1]
        self._trees = np.repeat(np.arange(len(widths)), widths)
        self._levels: list[_Level] = []

        level = _Level(~np.zeros_like(self.leaves), self.leaves, np.arange(len(order)))
        set_in_any = self.leaves
        while (widths > 1).any():
            first_child = np.flatnonzero(concat_ranges(0, widths) % FAN_OUT == 0)
            child_counts = np.diff(first_child, append=len(level.mask))
            set_in_all = np.bitwise_and.reduceat(level.pattern, first_child)
            set_in_any = np.bitwise_or.reduceat(set_in_any, first_child)
            shared_mask = ~(set_in_all ^ set_in_any)
            self._levels.append(
                level._replace(mask=level.mask & ~np.repeat(shared_mask, child_counts))
            )
            level = _Level(
                shared_mask,
                set_in_all,
                level.first_leaf[first_child],
                first_child,
                child_counts,
            )
            widths = (widths + FAN_OUT - 1) // FAN_OUT
        self._levels.append(level)

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (leaf, earlier leaf) indices in the same cell within Hamming distance ``max_distance``."""
        count = len(self.leaves)
        stack = [
            (
                len(self._levels) - 1,
                np.stack((np.arange(count), self._trees, np.zeros(count, np.int64))),
            )
        ]
        while stack:
            height, paths = stack.pop()
            if paths.shape[1] > _PATHS_AT_ONCE:
                stack.append((height, paths[:, _PATHS_AT_ONCE:]))
            level, (queries, nodes, distances) = (
                self._levels[height],
                paths[:, :_PATHS_AT_ONCE],
            )
            distances = distances + np.bitwise_count(
                (self.leaves[queries] ^ level.pattern[nodes]) & level.mask[nodes]
            )
            is_candidate = (distances <= max_distance) & (
                level.first_leaf[nodes] < queries
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield queries, nodes
            elif len(nodes):
                counts = level.children[nodes]
                child_paths = (
                    queries.repeat(counts),
                    concat_ranges(level.first_child[nodes], counts),
                    distances.repeat(counts),
                )
                stack.append((height - 1, np.stack(child_paths)))

    def groups(self, max_distance: int) -> np.ndarray:
        """Return, for each leaf, the index of the first leaf in its connected component."""
        roots = np.arange(len(self.leaves))
        for left, right in self.links(max_distance):
            while (roots_differ := roots[left] != roots[right]).any():
                left = roots[left[roots_differ]]
                right = roots[right[roots_differ]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparents := roots[roots], roots):
                    roots = grandparents
        return roots
