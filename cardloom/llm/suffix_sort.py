"""Suffix array construction by grouping (after Baier, "Linear-time suffix sorting", 2016) for many small string sets.

A group holds the suffixes that start with the same Lyndon prefix and covers a range of ranks. The first pass visits
groups in descending order. Each member's prefix is appended to that of its previous smaller suffix, which then moves
to a new group just above its old one. A second, ascending pass sorts each group by the suffixes that follow the
prefix. Every suffix is visited once per pass, with no lexicographic renaming or recursion.

The sets are independent, so each vectorized NumPy operation advances all of them by one group.
"""

from __future__ import annotations

import numpy as np

from cardloom.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

TERMINATOR = 0


class _SuffixGroups:
    """The current suffix groups, each identified by the first rank in its range."""

    def __init__(self, symbols: np.ndarray, set_sizes: np.ndarray):
        num_suffixes = len(symbols)
        set_ids = np.repeat(
            np.arange(len(set_sizes), dtype=np.min_scalar_type(len(set_sizes))),
            set_sizes,
        )
        self.of_suffix = np.empty(num_suffixes, np.int64)
        self.ending_at = np.empty(num_suffixes + 1, np.int64)
        self._size = np.empty(num_suffixes, np.int32)
        # A group's member list is written once, on creation. Members that later move out are skipped on read.
        self._lists = np.empty(2 * num_suffixes, np.int64)
        self._list_start = np.empty(num_suffixes, np.int32)
        self._list_length = np.empty(num_suffixes, np.int32)
        self._listed = 0
        order = np.lexsort((symbols, set_ids))
        run_starts, sizes = find_runs(symbols[order], set_ids)
        self._create(run_starts, sizes, order)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, in text order within each group."""
        lengths = self._list_length[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], lengths)]
        return candidates[self.of_suffix[candidates] == np.repeat(groups, lengths)]

    def promote(self, suffixes: np.ndarray, prefix_counts: np.ndarray) -> None:
        """Move suffixes to the top ranks of their groups, ranking those with more appended prefixes higher."""
        old_groups = self.of_suffix[suffixes]
        order = np.argsort(
            old_groups * (prefix_counts.max(initial=0) + 1) + prefix_counts,
            kind="stable",
        )
        suffixes = suffixes[order]
        old_groups = old_groups[order]
        run_starts, num_moved = find_runs(old_groups)
        source_groups = old_groups[run_starts]
        num_remaining = self._size[source_groups] - num_moved
        self._size[source_groups] = num_remaining
        self.ending_at[(source_groups + num_remaining)[num_remaining > 0]] = (
            source_groups[num_remaining > 0]
        )
        run_starts, sizes = find_runs(old_groups, prefix_counts[order])
        self._create(
            concat_ranges(source_groups + num_remaining, num_moved)[run_starts],
            sizes,
            suffixes,
        )

    def _create(
        self, groups: np.ndarray, sizes: np.ndarray, suffixes: np.ndarray
    ) -> None:
        self.of_suffix[suffixes] = np.repeat(groups, sizes)
        self.ending_at[groups + sizes] = groups
        self._size[groups] = self._list_length[groups] = sizes
        self._list_start[groups] = self._listed + np.cumsum(sizes) - sizes
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def sort_suffixes(symbols: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of consecutive string sets, as positions in ``symbols``.

    Every string must end in ``TERMINATOR``, which sorts before all other symbols. Equal suffixes keep their text order.
    """
    num_suffixes = len(symbols)
    set_offsets = lengths_to_offsets(set_sizes)
    terminators = np.flatnonzero(symbols == TERMINATOR)
    string_counts = np.diff(np.searchsorted(terminators, set_offsets))
    groups = _SuffixGroups(symbols, set_sizes)

    # Unvisited suffixes form a doubly linked list, so a back pointer always leads to a suffix that is not larger.
    prev_suffix = np.arange(-1, num_suffixes - 1)
    next_suffix = np.arange(1, num_suffixes + 1)
    visits = []
    cursors = set_offsets[1:]
    lower_bounds = set_offsets[:-1] + string_counts
    while (is_active := cursors > lower_bounds).any():
        cursors = groups.ending_at[cursors[is_active]]
        lower_bounds = lower_bounds[is_active]
        members = groups.members(cursors)
        # Members adjacent in the linked list repeat the same prefix and share their previous and next smaller suffix.
        run_starts = np.flatnonzero(prev_suffix[members] != np.roll(members, 1))
        run_lengths = np.diff(run_starts, append=len(members))
        prev_smaller = prev_suffix[members[run_starts]]
        next_smaller = next_suffix[members[run_starts + run_lengths - 1]]
        next_suffix[prev_smaller], prev_suffix[next_smaller] = (
            next_smaller,
            prev_smaller,
        )
        in_same_string = symbols[prev_smaller] != TERMINATOR
        groups.promote(prev_smaller[in_same_string], run_lengths[in_same_string])
        visits.append((members, run_lengths, next_smaller))

    ranks = np.empty(num_suffixes, np.int64)
    ranks[terminators] = concat_ranges(set_offsets[:-1], string_counts)
    for members, run_lengths, next_smaller in reversed(visits):
        group_ids = groups.of_suffix[members]
        remaining_repeats = -concat_ranges(-run_lengths, run_lengths)
        sort_keys = (
            group_ids * (run_lengths.max() + 1) + remaining_repeats
        ) * num_suffixes + np.repeat(ranks[next_smaller], run_lengths)
        run_starts, sizes = find_runs(group_ids)
        ranks[members[np.argsort(sort_keys, kind="stable")]] = concat_ranges(
            group_ids[run_starts], sizes
        )

    suffix_array = np.empty(num_suffixes, np.int64)
    suffix_array[ranks] = np.arange(num_suffixes)
    return suffix_array
