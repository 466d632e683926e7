"""Pairwise-complete Pearson correlations: each column pair uses the rows where both values are finite.

A correlation is null if there are fewer than two such rows or either column is constant on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, max_by

from cardloom.functions.numbers import finite_or_null
from cardloom.functions.text import sql_literals, quoted
from cardloom.operators.reshape import melt_numbers, union_all, pad_groups
from cardloom.operators.tasks import Batches, map_batches

# A sum of squared deviations below this fraction of the raw sum of squares indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def _pearson(products: str, squares_a: str, squares_b: str) -> str:
    ratio = f"{products} / (sqrt({squares_a}) * sqrt({squares_b}))"
    return f"IF({squares_a} > 0 AND {squares_b} > 0, greatest(-1D, least(1D, {ratio})), NULL)"


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return each column's correlation with ``target`` as ``feature``, ``rows`` and ``corr``."""
    long_df = melt_numbers(
        df.withColumn("_target", expr(finite_or_null(quoted(target)))),
        columns,
        ["_target"],
    )
    corr = _pearson(
        "regr_sxy(_target, value)",
        "regr_sxx(_target, value)",
        "regr_syy(_target, value)",
    )
    # Merging moments can give a constant column a tiny nonzero variance, so compare min and max instead.
    has_variance = "min(value) < max(value) AND min(_target) < max(_target)"
    grouped = pad_groups(
        long_df.dropna(subset=["value", "_target"]), "feature", columns
    ).groupBy("feature")
    return grouped.agg(
        expr("regr_count(_target, value) AS rows"),
        expr(f"IF({has_variance}, {corr}, NULL) AS corr"),
    )


def rank_correlations(correlations: DataFrame) -> DataFrame:
    """Add each feature's rank as ``position``: ``corr`` descending, nulls last, near-ties broken by name."""
    entry = "struct(corr IS NULL AS undefined, -round(corr, 9) AS strength, feature AS name, struct(*) AS row)"
    sorted_df = correlations.selectExpr(f"{entry} AS entry").selectExpr(
        "sort_array(collect_list(entry)) AS all"
    )
    return sorted_df.selectExpr("posexplode(all)").selectExpr(
        "col.row.*", "pos + 1 AS position"
    )


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str],
    cohort_expr: str = "'all'",
    cohorts: Sequence[str] = ("all",),
) -> DataFrame:
    """Return ``cohort``, ``col_a``, ``col_b``, ``rows`` and ``corr`` for every pair with ``col_a <= col_b``.

    ``cohort_expr`` assigns each row to one of ``cohorts``, and each cohort gets its own matrix.

    Hundreds of columns produce tens of thousands of pairs, too many for one aggregate each, and MLlib does not
    support pairwise deletion of missing values. Instead, each task reduces its partition to a set of moments
    using matrix products, and Spark merges them per pair. Shuffle size therefore depends on the number of tasks
    and columns, not the row count.
    """
    names = sorted(columns)
    numeric_exprs = [f"double({quoted(name)}) AS _{i}" for i, name in enumerate(names)]
    moments_df = map_batches(
        df.selectExpr(f"{cohort_expr} AS cohort", *numeric_exprs),
        _partition_moments,
        "cohort string, a bigint, b bigint, rows double, "
        "mean_a double, mean_b double, squares_a double, squares_b double, products double",
    )
    all_pairs_df = (
        df.sparkSession.range(len(names), numPartitions=1)
        .selectExpr("id AS a", f"explode(sequence(id, {len(names) - 1})) AS b")
        .selectExpr(
            "*", f"explode(array({sql_literals(cohorts)})) AS cohort", "0D AS rows"
        )
    )
    # Centre on the means of the task with the most rows, so a constant column's variance stays exactly 0.
    window = Window.partitionBy("cohort", "a", "b")
    shifted_df = union_all([moments_df, all_pairs_df]).withColumns(
        {
            f"mean_{side}": col(f"mean_{side}")
            - max_by(f"mean_{side}", "rows").over(window)
            for side in "ab"
        }
    )

    def merge_moment(moment: str, x: str, y: str) -> str:
        return f"(sum({moment} + rows * {x} * {y}) - try_divide(sum(rows * {x}) * sum(rows * {y}), sum(rows)))"

    corr = _pearson(
        merge_moment("products", "mean_a", "mean_b"),
        merge_moment("squares_a", "mean_a", "mean_a"),
        merge_moment("squares_b", "mean_b", "mean_b"),
    )
    corr_df = shifted_df.groupBy("cohort", "a", "b").agg(
        expr("bigint(sum(rows)) AS rows"), expr(f"{corr} AS corr")
    )
    names_sql = f"array({sql_literals(names)})"
    return corr_df.selectExpr(
        "cohort",
        f"{names_sql}[int(a)] AS col_a",
        f"{names_sql}[int(b)] AS col_b",
        "rows",
        "corr",
    )


def mirror_pairs(matrix_df: DataFrame) -> DataFrame:
    """Expand a triangular matrix to a full symmetric one by adding rows with ``col_a`` and ``col_b`` swapped."""
    pairs_expr = "array_distinct(array(struct(col_a AS _a, col_b AS _b), struct(col_b AS _a, col_a AS _b)))"
    mirrored_df = matrix_df.selectExpr("*", f"inline({pairs_expr})")
    return mirrored_df.withColumns({"col_a": col("_a"), "col_b": col("_b")}).drop(
        "_a", "_b"
    )


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[i, j]`` describes column i over the rows where both i and j are finite."""

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _partition_moments(batches: Batches) -> Batches:
    totals: dict[str, _Moments] = {}
    for batch in batches:
        cohorts, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        values = np.column_stack(columns)
        for cohort in set(cohorts):
            moments = _block_moments(values[cohorts == cohort])
            totals[cohort] = (
                _merge_moments(totals[cohort], moments) if cohort in totals else moments
            )
    for cohort, total in totals.items():
        a, b = np.triu_indices(len(total.rows))
        yield pa.record_batch(
            {
                "cohort": pa.repeat(cohort, len(a)),
                "a": a,
                "b": b,
                "rows": total.rows[a, b],
                "mean_a": total.means[a, b],
                "mean_b": total.means[b, a],
                "squares_a": total.squares[a, b],
                "squares_b": total.squares[b, a],
                "products": total.products[a, b],
            }
        )


def _block_moments(values: np.ndarray) -> _Moments:
    valid_mask = np.isfinite(values)
    centres = _first_non_null(values, valid_mask)
    shifted = np.where(valid_mask, values - centres, 0.0)
    indicators = valid_mask.astype(float)
    counts = indicators.T @ indicators
    sums = shifted.T @ indicators
    raw_squares = (shifted**2).T @ indicators
    means = sums / np.maximum(counts, 1)
    squares = raw_squares - sums * means
    products = shifted.T @ shifted - sums * means.T
    means += centres[:, None]

    # Recompute pairs that lost precision because a column is constant, or nearly so, on the rows valid for both.
    unstable = squares < _CANCELLATION_TOLERANCE * raw_squares
    for j in np.flatnonzero(unstable.any(axis=0)):
        i = np.flatnonzero(unstable[:, j])
        pair_mask = valid_mask[:, i] & valid_mask[:, [j]]
        means[i, j], deviations_i = _centre_columns(values[:, i], pair_mask)
        _, deviations_j = _centre_columns(
            np.broadcast_to(values[:, [j]], pair_mask.shape), pair_mask
        )
        squares[i, j] = (deviations_i**2).sum(axis=0)
        products[i, j] = products[j, i] = (deviations_i * deviations_j).sum(axis=0)
    return _Moments(counts, np.where(counts > 0, means, 0.0), squares, products)


def _first_non_null(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    first = values[valid_mask.argmax(axis=0), np.arange(values.shape[1])]
    return np.where(valid_mask.any(axis=0), first, 0.0)


def _centre_columns(
    values: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and deviations from the mean over valid entries. Exact for constant columns."""
    centres = _first_non_null(values, valid_mask)
    shifted = np.where(valid_mask, values - centres, 0.0)
    means = shifted.sum(axis=0) / valid_mask.sum(axis=0)
    return centres + means, np.where(valid_mask, shifted - means, 0.0)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    counts = left.rows + right.rows
    right_weight = right.rows / np.maximum(counts, 1)
    delta = right.means - left.means
    return _Moments(
        counts,
        left.means + delta * right_weight,
        left.squares + right.squares + left.rows * right_weight * delta**2,
        left.products + right.products + left.rows * right_weight * delta * delta.T,
    )
