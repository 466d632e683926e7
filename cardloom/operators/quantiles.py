"""Summary statistics and exact quantiles of long-format ``feature``/``value`` DataFrames from ``melt_numbers``.

Spark's exact ``percentile`` collects all of a column's distinct values in one task. Here quantile sketches narrow
a bracket around each target rank, by a factor of over a hundred per scan, until it contains few enough values
to sort. The result is exact, and no input rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    expr,
    first,
    percentile_approx,
    stddev_samp,
)

from cardloom.functions.text import quoted
from cardloom.operators.reshape import melt_numbers, create_local_frame
from cardloom.operators.tasks import Batches, map_batches, short_rows
from cardloom.sources.scratch import store

MAX_SORTED_VALUES = 50_000

_SKETCH_STEPS = 1_000
# Safety margin for sketch error, which is at most half a step.
_SAFETY_STEPS = 2
# The median search starts between these quantiles of a sample of roughly _SAMPLE_ROWS rows.
_LIKELY_RANGE = [0.48, 0.52]
_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Summary:
    """Count, mean, sample standard deviation and range of a feature's finite values. Undefined statistics are None."""

    count: int = 0
    mean: float | None = None
    std: float | None = None
    minimum: float | None = None
    maximum: float | None = None


class _Bracket(NamedTuple):
    """An interval ``[low, high]`` known to contain a feature's values at 0-based ``rank`` and ``rank + 1``."""

    feature: str
    rank: int
    low: float = -math.inf
    high: float = math.inf


def summarise_features(melted_df: DataFrame) -> dict[str, Summary]:
    """Return summary statistics for every feature present in ``melted_df``."""
    stats_df = melted_df.groupBy("feature").agg(
        F.count("value"),
        avg("value"),
        stddev_samp("value"),
        F.min("value"),
        F.max("value"),
    )
    return {feature: _clamp_summary(*stats) for feature, *stats in stats_df.collect()}


def summarise_wide(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Summarise each column that has finite values in a single scan, without unpivoting.

    Partial moments are computed per batch and column, then merged in Spark.
    """

    def compute_moments(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for index, column in enumerate(batch.columns):
                values = column.to_numpy(zero_copy_only=False)
                values = values[np.isfinite(values)]
                if len(values):
                    with np.errstate(all="ignore"):
                        sums = {
                            "total": values.sum(),
                            "squares": np.square(values - values.mean()).sum(),
                        }
                    rows.append(
                        {
                            "place": index,
                            "n": len(values),
                            **sums,
                            "low": values.min(),
                            "high": values.max(),
                        }
                    )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS _{index}" for index, name in enumerate(columns))
    )
    schema = (
        "place bigint, n bigint, total double, squares double, low double, high double"
    )
    mean_expr = "sum(total) OVER (PARTITION BY place) / sum(n) OVER (PARTITION BY place) AS mean"
    std_expr = (
        "sqrt(try_divide(sum(squares + n * pow(total / n - mean, 2)), sum(n) - 1))"
    )
    by_column = (
        map_batches(numeric_df, compute_moments, schema)
        .selectExpr("*", mean_expr)
        .groupBy("place")
    )
    stats_df = by_column.agg(
        F.sum("n"), first("mean"), expr(std_expr), F.min("low"), F.max("high")
    )
    with short_rows(df.sparkSession):
        return {
            columns[index]: _clamp_summary(*stats)
            for index, *stats in stats_df.collect()
        }


def _clamp_summary(
    count: int,
    mean: float | None,
    std: float | None,
    low: float | None,
    high: float | None,
) -> Summary:
    """Correct rounding errors: clamp the mean to the range and zero the standard deviation of a constant feature."""
    if not count:
        return Summary()
    return Summary(
        count,
        min(max(mean, low), high),
        0.0 if count > 1 and low == high else std,
        low,
        high,
    )


def exact_quantiles(
    melted_df: DataFrame,
    summaries: Mapping[str, Summary],
    probabilities: Sequence[float],
) -> dict[str, list[float]]:
    """Return exact quantiles for each non-empty feature, interpolated at rank ``probability * (n - 1)``."""
    ranks = {
        feature: [probability * (summary.count - 1) for probability in probabilities]
        for feature, summary in summaries.items()
        if summary.count
    }
    sizes = {
        _Bracket(feature, math.floor(rank)): summaries[feature].count
        for feature in ranks
        for rank in ranks[feature]
    }
    adjacent_values = _find_adjacent_values(melted_df, sizes)
    return {
        feature: [
            _interpolate(rank, *adjacent_values[feature, math.floor(rank)])
            for rank in ranks[feature]
        ]
        for feature in ranks
    }


def exact_medians(df: DataFrame, summaries: Mapping[str, Summary]) -> dict[str, float]:
    """Return the exact median of each summarised column with finite values in a wide, materialised DataFrame.

    For large inputs, a sample gives a candidate range per column, so that few values need unpivoting. Each range
    is validated with counts over all rows; columns whose median lies outside it fall back to a full search.
    """
    max_count, medians = (
        max((summary.count for summary in summaries.values()), default=0),
        {},
    )
    if max_count > MAX_SORTED_VALUES:
        sample_df = melt_numbers(
            df.sample(min(1.0, _SAMPLE_ROWS / max_count), seed=0), list(summaries)
        ).dropna()
        ranges = (
            sample_df.groupBy("feature")
            .agg(percentile_approx("value", _LIKELY_RANGE, _SKETCH_STEPS))
            .collect()
        )
        medians = _medians_within(df, summaries, dict(ranges)) if ranges else {}
    if unresolved := {
        name: summary
        for name, summary in summaries.items()
        if summary.count and name not in medians
    }:
        quantiles = exact_quantiles(
            melt_numbers(df, list(unresolved)), unresolved, [0.5]
        )
        medians |= {name: median for name, (median,) in quantiles.items()}
    return medians


def _medians_within(
    df: DataFrame,
    summaries: Mapping[str, Summary],
    ranges: Mapping[str, Sequence[float]],
) -> dict[str, float]:
    """Return the medians that lie in their column's range. Values at or beyond the bounds are only counted."""

    def filter_and_count(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for (name, (low, high)), column in zip(ranges.items(), batch.columns):
                values = column.to_numpy(zero_copy_only=False)
                values = values[np.isfinite(values)]
                masks = {
                    "below": values < low,
                    "passed": values <= low,
                    "reached": values <= high,
                }
                in_range = values[(low < values) & (values < high)]
                rows.append(
                    {"feature": name, "inside": in_range}
                    | {key: int(masks[key].sum()) for key in masks}
                )
            yield pa.RecordBatch.from_pylist(rows)

    numeric_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in map(quoted, ranges))
    )
    schema = "feature string, inside array<double>, below bigint, passed bigint, reached bigint"
    partial_df = store(map_batches(numeric_df, filter_and_count, schema))
    totals = partial_df.groupBy("feature").agg(
        F.sum(F.size("inside")), F.sum("below"), F.sum("passed"), F.sum("reached")
    )
    ranks = {name: 0.5 * (summaries[name].count - 1) for name in ranges}
    sizes = {}
    for name, size, count_lt_low, count_le_low, count_le_high in totals.collect():
        if count_lt_low <= ranks[name] <= count_le_high - 1:
            sizes[
                _Bracket(name, math.floor(ranks[name]) - count_le_low, *ranges[name])
            ] = size
    adjacent_values = _find_adjacent_values(
        partial_df.selectExpr("feature", "explode_outer(inside) AS value"), sizes
    )
    return {
        name: _interpolate(ranks[name], *pair)
        for (name, _), pair in adjacent_values.items()
    }


def _find_adjacent_values(
    melted_df: DataFrame, sizes: Mapping[_Bracket, int]
) -> dict[tuple[str, int], tuple[float, float]]:
    """Narrow brackets too large to sort, then call ``_select_at_ranks``. ``sizes`` bounds their value counts."""
    while oversized := [
        bracket for bracket, size in sizes.items() if size > MAX_SORTED_VALUES
    ]:
        sizes = {
            bracket: size
            for bracket, size in sizes.items()
            if size <= MAX_SORTED_VALUES
        }
        sizes.update(_narrow_brackets(melted_df, oversized))
    return _select_at_ranks(melted_df, list(sizes))


def _interpolate(place: float, below: float, above: float) -> float:
    return below + (above - below) * (place % 1) if place % 1 else below


def _scan(
    melted_df: DataFrame, brackets: Sequence[_Bracket], *aggregates: str
) -> DataFrame:
    """Per bracket, count values at or below the lower bound as ``passed`` and aggregate those strictly ``inside``."""
    bounds = create_local_frame(
        melted_df.sparkSession,
        brackets,
        "feature string, rank bigint, low double, high double",
    )
    return (
        melted_df.join(broadcast(bounds), "feature")
        .withColumn("inside", expr("IF(low < value AND value < high, value, NULL)"))
        .groupBy(*_Bracket._fields)
        .agg(expr("count_if(value <= low) AS passed"), *map(expr, aggregates))
    )


def _narrow_brackets(
    melted_df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, int]:
    """Return narrower brackets, each with an upper bound on the number of values strictly inside it."""
    probabilities = ", ".join(
        f"{step / _SKETCH_STEPS}D" for step in range(_SKETCH_STEPS + 1)
    )
    sketch_expr = f"percentile_approx(inside, array({probabilities}), {2 * _SKETCH_STEPS}) AS steps"

    def narrow_bracket(row: Row) -> tuple[_Bracket, int]:
        if row.size <= MAX_SORTED_VALUES:
            return _Bracket(row.feature, row.rank, row.low, row.high), row.size
        local_rank = min(max(row.rank - row.passed, 0), row.size)
        low_step = local_rank * _SKETCH_STEPS // row.size - _SAFETY_STEPS
        high_step = (local_rank + 2) * _SKETCH_STEPS // row.size + 1 + _SAFETY_STEPS
        low = row.steps[low_step] if low_step >= 0 else row.low
        high = row.steps[high_step] if high_step <= _SKETCH_STEPS else row.high
        return (
            _Bracket(row.feature, row.rank, low, high),
            row.size * (high_step - low_step + 2) // _SKETCH_STEPS,
        )

    return dict(
        map(
            narrow_bracket,
            _scan(melted_df, brackets, "count(inside) AS size", sketch_expr).collect(),
        )
    )


def _select_at_ranks(
    melted_df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[tuple[str, int], tuple[float, float]]:
    """Return the values at each bracket's rank and the next. Ties at either bound are counted, never collected."""
    rank_template = "IF({0} < passed, low, coalesce(get(sorted, int(least({0} - passed, size(sorted)))), high))"
    selected_df = _scan(
        melted_df, brackets, "sort_array(collect_list(inside)) AS sorted"
    ).selectExpr(
        "feature",
        "rank",
        rank_template.format("rank"),
        rank_template.format("rank + 1"),
    )
    return {
        (feature, rank): (below, above)
        for feature, rank, below, above in selected_df.collect()
    }
