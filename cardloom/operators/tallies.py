"""Fixed-size, mergeable partial aggregates per key, used to derive a ``FeatureSpec``'s running features.

Numeric columns store their count, sum, min, max and sum of squared deviations. Ratio columns store their non-null
count and the count of each listed value. This allows incremental feature updates without rereading old events.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import sql_literal, quoted
from cardloom.operators.reshape import replace_nan_with_null
from cardloom.operators.rollup import FeatureSpec

# Column holding the total number of events per key.
EVENT_COUNT_COLUMN = "_events"

_MEAN = "try_divide({sum}, {count})"
# For each numeric partial aggregate: SQL to compute it from events, and SQL to merge two partials (Chan et al., 1979).
_PARTIAL_AGGREGATES = {
    "count": ("count({0})", "sum({count})"),
    "sum": ("sum({0})", "sum({sum})"),
    "min": ("min({0})", "min({min})"),
    "max": ("max({0})", "max({max})"),
    "squares": (
        "var_pop({0}) * count({0})",
        "sum({squares}) + try_divide(max({count}) * (sum({count}) - max({count})), sum({count}))"
        f" * pow(max({_MEAN}) - min({_MEAN}), 2)",
    ),
}
_STATISTICS = {
    **{name: f"{{{name}}}" for name in ("count", "sum", "min", "max")},
    "mean": _MEAN,
    "std": "sqrt(try_divide({squares}, {count} - 1))",
}


def split_feature_spec(recipe: FeatureSpec) -> tuple[FeatureSpec, FeatureSpec]:
    """Split a spec into the features that can be derived from partial aggregates and the rest."""
    mergeable = _STATISTICS.keys() - recipe.custom.keys()
    incremental = {
        column: [name for name in names if name in mergeable]
        for column, names in recipe.statistics.items()
    }
    rest = {
        column: [name for name in names if name not in mergeable]
        for column, names in recipe.statistics.items()
    }
    return replace(recipe, statistics=incremental, tops=()), replace(
        recipe, statistics=rest, shares={}, domains={}
    )


def compute_partial_aggregates(
    events: DataFrame, key: str, recipe: FeatureSpec
) -> DataFrame:
    """Compute one row of partial aggregates for each key in ``events``."""
    return (
        replace_nan_with_null(events)
        .groupBy(key)
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr, _ in _partial_column_specs(recipe)
            )
        )
    )


def merge_partial_aggregates(
    old: DataFrame, new: DataFrame, key: str, recipe: FeatureSpec
) -> DataFrame:
    """Merge two sets of partial aggregates by key."""
    return (
        old.unionByName(new)
        .groupBy(key)
        .agg(
            *(
                F.expr(f"{merge_expr} AS {name}")
                for name, _, merge_expr in _partial_column_specs(recipe)
            )
        )
    )


def features_from_partial_aggregates(
    partials: DataFrame, key: str, recipe: FeatureSpec
) -> DataFrame:
    """Derive the spec's running features, matching the result of ``aggregate_features`` on the raw events."""
    stat_exprs = [
        _STATISTICS[statistic].format(**_partial_column_names(column))
        for column, statistic in _tallied(recipe)
    ]
    ratio_exprs = [
        f"try_divide({_partial_column_name(column, index)}, {_partial_column_name(column, 'present')})"
        for column, values in recipe.shares.items()
        for index in range(len(values))
    ]
    feature_exprs = zip(
        [*stat_exprs, *ratio_exprs], recipe.running_features, strict=True
    )
    return partials.selectExpr(
        quoted(key),
        *(f"{expr} AS {quoted(feature.name)}" for expr, feature in feature_exprs),
    )


def _tallied(recipe: FeatureSpec) -> list[tuple[str, str]]:
    requested = [
        (f.column, f.statistic)
        for f in recipe.running_features
        if f.statistic != "ratio"
    ]
    if unsupported := {statistic for _, statistic in requested} - (
        _STATISTICS.keys() - recipe.custom.keys()
    ):
        raise ValueError(
            f"these statistics cannot be merged from tallies: {sorted(unsupported)}"
        )
    return requested


def _partial_column_specs(recipe: FeatureSpec) -> list[tuple[str, str, str]]:
    """Return the name, aggregate expression and merge expression of each partial aggregate column."""
    specs = [(EVENT_COUNT_COLUMN, "count(*)", f"sum({EVENT_COUNT_COLUMN})")]
    for column in dict(_tallied(recipe)):
        names = _partial_column_names(column)
        for suffix, (agg_expr, merge_expr) in _PARTIAL_AGGREGATES.items():
            specs.append(
                (
                    names[suffix],
                    agg_expr.format(quoted(column)),
                    merge_expr.format(**names),
                )
            )
    for column, values in recipe.shares.items():
        counters = {
            index: f"count_if({quoted(column)} = {sql_literal(value)})"
            for index, value in enumerate(values)
        }
        for suffix, agg_expr in {
            "present": f"count({quoted(column)})",
            **counters,
        }.items():
            specs.append(
                (
                    _partial_column_name(column, suffix),
                    agg_expr,
                    f"sum({_partial_column_name(column, suffix)})",
                )
            )
    return specs


def _partial_column_names(column: str) -> dict[str, str]:
    return {
        suffix: _partial_column_name(column, suffix) for suffix in _PARTIAL_AGGREGATES
    }


def _partial_column_name(column: str, suffix: str | int) -> str:
    return quoted(f"{column}__{suffix}")
