"""Split texts into short passages so that identical windows can be co-located and matched.

A window is any substring of the minimum match length. Its anchor (minimizer) is the smallest hash among its shorter
substrings, so identical windows have the same anchor regardless of position. A passage is a run of consecutive
windows that share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cardloom.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_runs,
)
from cardloom.llm.suffix_sort import TERMINATOR, sort_suffixes

# Bytes hashed and symbols sorted per batch, to keep intermediate arrays small.
_HASH_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 18


class Passages(NamedTuple):
    """The start offset, window count and anchor of each passage."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray) -> Passages:
        """Select passages by index array or boolean mask."""
        return Passages(*(field[indexer] for field in self))

    def split(self, max_windows: int) -> Passages:
        """Split into passages of at most ``max_windows`` windows each."""
        chunk_counts = (self.windows + max_windows - 1) // max_windows
        offsets = concat_ranges(0, chunk_counts) * max_windows
        starts, windows, anchors = (np.repeat(field, chunk_counts) for field in self)
        return Passages(
            starts + offsets, np.minimum(windows - offsets, max_windows), anchors
        )


@dataclass(frozen=True)
class PassageSplitter:
    """Extracts and matches passages for windows of ``length`` bytes."""

    length: int

    @property
    def anchor_length(self) -> int:
        """Anchor size, about half a window: long enough to be rare, short enough for many adjacent windows to share."""
        return 8 * max(1, self.length // 16)

    @property
    def most_windows(self) -> int:
        """Maximum number of windows that can contain a single occurrence of an anchor."""
        return self.length - self.anchor_length + 1

    @property
    def content(self) -> np.dtype:
        """Structured dtype for a passage's window count and bytes, zero-padded to a fixed width."""
        return np.dtype(
            [("windows", "u2"), ("bytes", "u1", self.length + self.most_windows - 1)]
        )

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Passages:
        """Split the texts delimited by ``offsets`` into passages. ``data`` needs two windows of trailing padding."""
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        # Even segment ids mark the positions in a text where a window starts; odd ids mark its tail.
        segment_lengths = np.diff(
            np.column_stack((offsets[:-1], window_ends)).ravel(), append=offsets[-1]
        )
        segment_ids = np.repeat(
            np.arange(len(segment_lengths), dtype=np.int32), segment_lengths
        )
        parts = []
        for start in range(0, offsets[-1] + 1, _HASH_BATCH_SIZE):
            batch_segments = segment_ids[start : start + _HASH_BATCH_SIZE]
            positions = slice(
                start, start + len(batch_segments) + self.most_windows - 1
            )
            anchors = _sliding_minimum(
                _hash(data, positions, self.anchor_length), self.most_windows
            )
            run_starts, run_lengths = find_runs(anchors, batch_segments)
            parts.append(
                Passages(
                    start + run_starts,
                    run_lengths,
                    combine_hashes(0, anchors[run_starts]),
                ).take(batch_segments[run_starts] % 2 == 0)
            )
        return concat_passages(parts).split(self.most_windows)

    def single_windows(self, data: np.ndarray, passages: Passages) -> Passages:
        """Return one passage per window, using the hash of the full window as its anchor."""
        windows = passages.split(1)
        return windows._replace(anchors=_hash(data, windows.starts, self.length))

    def digests(self, data: np.ndarray, passages: Passages) -> np.ndarray:
        """Hash each passage from its first and last windows, which together cover all its bytes."""
        last_hashes = _hash(data, passages.starts + passages.windows - 1, self.length)
        return combine_hashes(
            _hash(data, passages.starts, self.length), combine_hashes(0, last_hashes)
        )

    def contents(self, data: np.ndarray, passages: Passages) -> np.ndarray:
        """Copy the passages from ``data`` into zero-padded, fixed-width records."""
        contents = np.empty(len(passages.starts), self.content)
        width = contents["bytes"].shape[1]
        contents["windows"] = passages.windows
        contents["bytes"] = sliding_window_view(data, width)[passages.starts]
        contents["bytes"] *= (
            np.arange(width) < (passages.windows + self.length - 1)[:, None]
        )
        return contents

    def earlier_windows(
        self, contents: np.ndarray, anchors: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a (passage, window) mask of the windows that also occur in a passage with a smaller doc id."""
        sizes = contents["windows"].astype(np.int64) + self.length
        _, first_indices, group_ids = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        has_multiple_docs = (
            np.bincount(group_ids, doc_ids != doc_ids[first_indices][group_ids]) > 0
        )
        # Batch anchor groups of similar size together, because they need a similar number of sort iterations.
        order = np.lexsort((group_ids, np.bincount(group_ids, sizes)[group_ids]))
        order = order[has_multiple_docs[group_ids[order]]]
        group_offsets = lengths_to_offsets(find_runs(group_ids[order])[1])
        group_sizes = np.diff(lengths_to_offsets(sizes[order])[group_offsets])
        is_duplicate = np.zeros((len(contents), self.most_windows), bool)
        for group_slice in chunk_by_size(group_sizes, _SORT_BATCH_SIZE):
            indices = order[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            passage_idx, window_idx, ranks = self._sorted_windows(
                contents[indices], sizes[indices], group_sizes[group_slice]
            )
            window_doc_ids = doc_ids[indices[passage_idx]]
            run_starts, run_lengths = find_runs(ranks)
            is_duplicate[indices[passage_idx], window_idx] = window_doc_ids > np.repeat(
                np.minimum.reduceat(window_doc_ids, run_starts), run_lengths
            )
        return is_duplicate

    def _sorted_windows(
        self, contents: np.ndarray, sizes: np.ndarray, group_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each window's passage index, offset in the passage and dense rank, in suffix array order."""
        padded = np.pad(contents["bytes"].astype(np.uint16) + 1, ((0, 0), (0, 1)))
        padded[np.arange(len(sizes)), sizes - 1] = TERMINATOR
        in_bounds = np.arange(padded.shape[1]) < sizes[:, None]
        passage_idx, offsets = np.nonzero(in_bounds)
        suffixes = sort_suffixes(padded[in_bounds], group_sizes)
        suffixes = suffixes[(offsets < contents["windows"][passage_idx])[suffixes]]
        passage_idx = passage_idx[suffixes]
        offsets = offsets[suffixes]
        windows = sliding_window_view(contents["bytes"], self.length, axis=1)[
            passage_idx, offsets
        ]
        return (
            passage_idx,
            offsets,
            lengths_to_offsets((windows[1:] != windows[:-1]).any(axis=1)),
        )


def concat_passages(parts: list[Passages]) -> Passages:
    """Concatenate ``parts`` into a single ``Passages``."""
    return Passages(*map(np.concatenate, zip(*parts)))


def deduplicate_passages(
    contents: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct passages, keeping the smallest doc id of each, and the inverse indices."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(contents).view(np.uint8))]
    values = pa.Array.from_buffers(pa.binary(contents.itemsize), len(contents), buffers)
    codes = values.dictionary_encode().indices.to_numpy()
    order = np.lexsort((doc_ids, codes))
    return order[find_runs(codes[order])[0]], codes


def _hash(data: np.ndarray, positions: np.ndarray | slice, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, reading eight bytes at a time."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = length
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = combine_hashes(hashes, words[offset:][positions])
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
