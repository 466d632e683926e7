"""Imputation and scaling. Statistics are fitted on one DataFrame and can be applied to any other.

Null, NaN and infinite values count as missing. Only one or two statistics per column are collected.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cardloom.functions.numbers import finite_or_null
from cardloom.functions.text import sql_literal, sql_literals, quoted
from cardloom.operators.quantiles import Summary, exact_medians, summarise_wide
from cardloom.operators.reshape import melt_numbers, replace_columns

# Added to the standard deviation before dividing by it, so that a constant column scales to 0.
MIN_STDDEV = 1e-7
# Scaled model inputs are clipped to this magnitude, so that even extreme outliers fit in float32.
_SCALED_LIMIT = 1e30


def summarise_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Return summary statistics of each column's finite values, in the order of ``columns``."""
    summaries = summarise_wide(df, columns)
    return {name: summaries.get(name, Summary()) for name in columns}


def column_means(
    df: DataFrame,
    columns: Sequence[str],
    weight: str = "1",
    default: float | None = 0.0,
) -> dict[str, float | None]:
    """Return the mean of each column's finite values, weighted by ``weight``, or ``default`` if it has none."""
    melted_df = melt_numbers(
        df.withColumn("_weight", expr(weight)), columns, ["_weight"]
    )
    mean_expr = (
        "least(greatest(sum(_weight * value) / sum(_weight), min(value)), max(value))"
    )
    valid_df = melted_df.filter("value IS NOT NULL AND _weight > 0")
    means = dict(valid_df.groupBy("feature").agg(expr(mean_expr)).collect())
    return {name: means.get(name, default) for name in columns}


def fill_missing(
    df: DataFrame,
    fills: Mapping[str, float | None],
    flagged_columns: Sequence[str] = (),
) -> DataFrame:
    """Cast columns to double and impute missing values. Add a ``COLUMN_na`` indicator for ``flagged_columns``."""
    imputed = {
        name: f"coalesce({finite_or_null(quoted(name))}, {sql_literal(fill)})"
        for name, fill in fills.items()
    }
    indicators = {
        f"{name}_na": f"{finite_or_null(quoted(name))} IS NULL"
        for name in flagged_columns
    }
    return replace_columns(df, imputed | indicators)


def standardize(df: DataFrame, summaries: Mapping[str, Summary]) -> DataFrame:
    """Centre and scale the columns. Missing values and columns with no standard deviation become null."""

    def build_zscore_expr(name: str, summary: Summary) -> str:
        if summary.std is None:
            return "double(NULL)"
        return f"({finite_or_null(quoted(name))} - {sql_literal(summary.mean)}) / {sql_literal(summary.std + MIN_STDDEV)}"

    return replace_columns(
        df,
        {name: build_zscore_expr(name, summary) for name, summary in summaries.items()},
    )


def scaled_array(array_expr: str, summaries: Collection[Summary]) -> str:
    """Return SQL that centres and scales a numeric array with one element per summary and no missing values."""
    mean = f"array({sql_literals(summary.mean or 0.0 for summary in summaries)})[place]"
    scale = f"array({sql_literals((summary.std or 0.0) + MIN_STDDEV for summary in summaries)})[place]"
    clipped = f"least(greatest((x - {mean}) / {scale}, {sql_literal(-_SCALED_LIMIT)}), {sql_literal(_SCALED_LIMIT)})"
    return f"transform({array_expr}, (x, place) -> {clipped})"


@dataclass(frozen=True)
class MedianImputer:
    """A fitted imputer: exact medians, the columns that had missing values, and post-imputation summaries."""

    medians: dict[str, float]
    flagged: list[str]
    filled: dict[str, Summary]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MedianImputer:
        """Fit on ``df``, which is scanned several times. A column with no finite values gets a median of 0."""
        row_count = df.count()
        summaries = summarise_columns(df, columns)
        medians = dict.fromkeys(columns, 0.0) | exact_medians(df, summaries)
        n_missing = {
            name: row_count - summary.count for name, summary in summaries.items()
        }
        filled = {
            name: _update_summary_with_fills(
                summaries[name], medians[name], n_missing[name]
            )
            for name in columns
        }
        return cls(medians, [name for name in columns if n_missing[name]], filled)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add indicators for the columns that had missing values at fit time."""
        return fill_missing(df, self.medians, self.flagged)

    def scaled_with_flags(self) -> Column:
        """Return an array of doubles: the imputed, centred and scaled columns, then the 0/1 missing indicators."""
        fills = np.array(list(self.medians.values()))
        means = np.array([summary.mean or 0.0 for summary in self.filled.values()])
        scales = np.array(
            [(summary.std or 0.0) + MIN_STDDEV for summary in self.filled.values()]
        )
        flag_indices = [list(self.medians).index(name) for name in self.flagged]

        def prepare(*columns: pa.Array) -> pa.Array:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            ).T
            missing = ~np.isfinite(values)
            with np.errstate(all="ignore"):
                scaled = (np.where(missing, fills, values) - means) / scales
            features = np.hstack(
                [
                    np.fmin(np.maximum(scaled, -_SCALED_LIMIT), _SCALED_LIMIT),
                    missing[:, flag_indices],
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * features.shape[1], features.ravel()
            )

        return arrow_udf(prepare, "array<double>")(
            *(expr(f"double({quoted(name)})") for name in self.medians)
        )


def _update_summary_with_fills(summary: Summary, value: float, copies: int) -> Summary:
    """Return the summary after adding ``copies`` occurrences of an in-range ``value``, avoiding another scan."""
    if not copies:
        return summary
    if not summary.count:
        return Summary(copies, value, 0.0 if copies > 1 else None, value, value)
    count = summary.count + copies
    delta = value - summary.mean
    sum_squares = (summary.std or 0.0) ** 2 * (
        summary.count - 1
    ) + delta**2 * summary.count * copies / count
    mean = summary.mean + delta * copies / count
    std = (sum_squares / (count - 1)) ** 0.5
    return Summary(count, mean, std, summary.minimum, summary.maximum)
