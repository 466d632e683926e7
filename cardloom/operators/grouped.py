"""Vectorised per-key aggregations of one column in a bucket. Nulls and NaN are ignored, as in recipes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class GroupedNumbers:
    """Numeric aggregates per group. ``group_ids`` holds each row's group index and must be sorted ascending."""

    def __init__(self, column: pa.Array, group_ids: np.ndarray, size: int):
        self.values, self.groups = _drop_missing(column, group_ids)
        self.values = self.values.to_numpy()
        self.counts = np.bincount(self.groups, minlength=size)
        self.empty = self.counts == 0
        self.totals = np.bincount(self.groups, self.values, size).astype(float)
        self.low, self.high = self._reduce(np.minimum, self.values), self._reduce(
            np.maximum, self.values
        )

    def sum(self) -> pa.Array:
        """Return the sum per group. Integer sums are exact; floats are added in row order."""
        if self.values.dtype.kind == "f":
            return pa.array(self.totals, mask=self.empty)
        if np.any(np.abs(self.totals) >= 2.0**63):
            raise OverflowError("a sum does not fit a bigint")
        return pa.array(
            self._reduce(np.add, self.values.astype(np.int64)), mask=self.empty
        )

    def mean(self) -> pa.Array:
        """Return the mean per group, or null for an empty group."""
        return pa.array(self.totals / np.maximum(self.counts, 1), mask=self.empty)

    def min(self) -> pa.Array:
        """Return the minimum per group, or null for an empty group."""
        return pa.array(self.low, mask=self.empty)

    def max(self) -> pa.Array:
        """Return the maximum per group, or null for an empty group."""
        return pa.array(self.high, mask=self.empty)

    def std(self) -> pa.Array:
        """Return the sample standard deviation. Means are clamped to [min, max] so constant groups give exactly 0."""
        with np.errstate(all="ignore"):
            means = np.clip(self.totals / self.counts, self.low, self.high)
            sum_squares = np.bincount(
                self.groups, np.square(self.values - means[self.groups]), len(means)
            )
            return pa.array(
                np.sqrt(sum_squares / (self.counts - 1)), mask=self.counts < 2
            )

    def _reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        results = np.zeros(len(self.counts), values.dtype)
        results[~self.empty] = ufunc.reduceat(
            values, (np.cumsum(self.counts) - self.counts)[~self.empty]
        )
        return results


class GroupedValues:
    """Counts, ratios and modes per group, computed from the frequency of each (group, value) pair."""

    def __init__(self, column: pa.Array, group_ids: np.ndarray, size: int):
        values, group_ids = _drop_missing(column, group_ids)
        encoded = values.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        self.domain = encoded.dictionary.take(order)
        self.base = max(len(order), 1)
        pairs = group_ids * self.base + np.argsort(order)[encoded.indices.to_numpy()]
        pairs, self.rows = np.unique(
            pairs.astype(np.int32 if size * self.base < 2**31 else int),
            return_counts=True,
        )
        self.groups, self.codes = np.divmod(pairs, self.base)
        self.counts = np.bincount(self.groups, self.rows, size).astype(np.int64)
        self.empty = self.counts == 0

    def count(self) -> pa.Array:
        """Return the number of non-missing values per group."""
        return pa.array(self.counts)

    def nunique(self) -> pa.Array:
        """Return the number of distinct values per group."""
        return pa.array(np.bincount(self.groups, minlength=len(self.counts)))

    def top(self) -> pa.Array:
        """Return the mode per group, breaking ties by the smallest value."""
        max_scores = np.zeros_like(self.counts)
        np.maximum.at(max_scores, self.groups, self.rows * self.base - self.codes)
        return self.domain.take(pa.array(-max_scores % self.base, mask=self.empty))

    def ratio(self, value: bool | int | str) -> pa.Array:
        """Return the fraction of each group's values that equal ``value``, or null for an empty group."""
        is_match = pc.equal(self.domain, value).to_numpy(zero_copy_only=False)[
            self.codes
        ]
        match_counts = np.bincount(
            self.groups[is_match], self.rows[is_match], len(self.counts)
        )
        return pa.array(match_counts / np.maximum(self.counts, 1), mask=self.empty)


def _drop_missing(
    column: pa.Array, group_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_valid = ~column.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)
    return (
        (column, group_ids)
        if is_valid.all()
        else (column.filter(is_valid), group_ids[is_valid])
    )
