"""Plot-ready histogram and density tables computed from long-format ``feature``/``value`` DataFrames."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from cardloom.functions.text import sql_literal
from cardloom.operators.quantiles import Summary, exact_quantiles
from cardloom.operators.reshape import create_local_frame, union_all

# Beyond this many bandwidths, the normal density underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``, covering ``rows`` values in total."""

    low: float
    high: float
    count: int
    rows: int


def scott_bins(df: DataFrame, weight: str = "1L") -> dict[str, Bins]:
    """Compute bins for each feature using Scott's normal reference rule, weighting each value by ``weight``."""
    df = df.filter("value IS NOT NULL").selectExpr(
        "feature", "value", f"{weight} AS weight"
    )
    means_df = df.groupBy("feature").agg(
        expr("sum(weight * value) / sum(weight) AS mean")
    )
    stats_df = (
        df.join(broadcast(means_df), "feature")
        .groupBy("feature")
        .agg(
            F.sum("weight"),
            F.min("value"),
            F.max("value"),
            expr("sum(weight * pow(value - mean, 2)) / sum(weight)"),
        )
    )
    bins = {}
    for feature, row_count, low, high, variance in stats_df.collect():
        width = math.sqrt(variance) * (24 * math.sqrt(math.pi) / row_count) ** (1 / 3)
        bins[feature] = _make_bins(
            low, high, (high - low) / width if width else 1, row_count
        )
    return bins


def freedman_diaconis_bins(
    df: DataFrame, summaries: Mapping[str, Summary], max_bins: int = 50
) -> dict[str, Bins]:
    """Compute bins for each feature using the Freedman-Diaconis rule, or the square-root rule if the IQR is 0."""
    bins = {}
    for feature, (q1, q3) in exact_quantiles(df, summaries, [0.25, 0.75]).items():
        summary = summaries[feature]
        width = 2 * (q3 - q1) / summary.count ** (1 / 3)
        num_bins = (
            (summary.maximum - summary.minimum) / width
            if width
            else math.isqrt(summary.count)
        )
        bins[feature] = _make_bins(
            summary.minimum, summary.maximum, min(num_bins, max_bins), summary.count
        )
    return bins


def _make_bins(low: float, high: float, num_bins: float, row_count: int) -> Bins:
    if low == high:
        return Bins(low - 0.5, high + 0.5, 1, row_count)
    return Bins(low, high, max(1, math.ceil(num_bins)), row_count)


def histogram(df: DataFrame, bins: Mapping[str, Bins], weight: str = "1L") -> DataFrame:
    """Return ``lower_edge``, ``upper_edge``, ``rows`` and ``density`` per ``feature`` and ``bin``.

    Empty bins are included. Each bin includes its lower edge, and the last also includes its upper edge. Each
    value is weighted by ``weight``.
    """
    spark = df.sparkSession
    bin_specs_df = broadcast(
        create_local_frame(
            spark,
            [
                (name, b.low, b.high, (b.high - b.low) / b.count, b.count - 1, b.rows)
                for name, b in bins.items()
            ],
            "feature string, low double, high double, step double, last bigint, total bigint",
        )
    )
    # Floating-point division can be off by one bin for a value on an edge, so check the estimate against the edges.
    binned_df = (
        df.filter("value IS NOT NULL")
        .join(bin_specs_df, "feature")
        .withColumn("guess", expr("least(floor(try_divide(value - low, step)), last)"))
        .selectExpr(
            "feature",
            """CASE WHEN value < low + guess * step THEN guess - 1
                    WHEN guess < last AND value >= low + (guess + 1) * step THEN guess + 1
                    ELSE guess END AS bin""",
            f"{weight} AS rows",
        )
    )
    zero_count_dfs = [
        spark.range(spec.count).selectExpr(
            f"{sql_literal(name)} AS feature", "id AS bin", "0L AS rows"
        )
        for name, spec in bins.items()
    ]
    counts_df = (
        union_all([binned_df, *zero_count_dfs])
        .groupBy("feature", "bin")
        .agg(F.sum("rows").alias("rows"))
    )
    return counts_df.join(bin_specs_df, "feature").selectExpr(
        "feature",
        "int(bin) AS bin",
        "low + bin * step AS lower_edge",
        "IF(bin = last, high, low + (bin + 1) * step) AS upper_edge",
        "rows",
        "try_divide(rows, total * step) AS density",
    )


def density_curves(
    df: DataFrame, summaries: Mapping[str, Summary], num_points: int = 100
) -> DataFrame:
    """Return Gaussian kernel density estimates as ``feature``, ``point``, ``x`` and ``density``.

    Constant features are skipped. The bandwidth is the sample standard deviation times ``n ** -0.2``, and each
    curve extends three bandwidths beyond the data. Each value contributes to the grid points within the kernel
    cutoff, and the sums are partially aggregated before the shuffle.
    """
    grids = []
    for feature, summary in summaries.items():
        if summary.std:
            bandwidth = summary.std * summary.count**-0.2
            start = summary.minimum - 3 * bandwidth
            stop = summary.maximum + 3 * bandwidth
            grids.append(
                (
                    feature,
                    start,
                    (stop - start) / (num_points - 1),
                    bandwidth,
                    summary.count,
                )
            )
    schema = "feature string, start double, step double, bandwidth double, total bigint"
    grids = create_local_frame(df.sparkSession, grids, schema)

    first_point = (
        f"greatest(floor((value - {_KERNEL_CUTOFF} * bandwidth - start) / step), 0)"
    )
    last_point = f"least(ceil((value + {_KERNEL_CUTOFF} * bandwidth - start) / step), {num_points - 1})"
    kernels_df = (
        df.filter("value IS NOT NULL")
        .join(broadcast(grids), "feature")
        .withColumn(
            "point", expr(f"explode(sequence(int({first_point}), int({last_point})))")
        )
        .withColumn("distance", expr("(start + point * step - value) / bandwidth"))
        .selectExpr("feature", "point", "exp(-distance * distance / 2) AS height")
    )
    all_points_df = grids.selectExpr(
        "feature", f"explode(sequence(0, {num_points - 1})) AS point", "0D AS height"
    )
    sums_df = (
        kernels_df.unionByName(all_points_df)
        .groupBy("feature", "point")
        .agg(F.sum("height").alias("height"))
    )
    return sums_df.join(broadcast(grids), "feature").selectExpr(
        "feature",
        "point",
        "start + point * step AS x",
        "height / (total * bandwidth * sqrt(2 * pi())) AS density",
    )
