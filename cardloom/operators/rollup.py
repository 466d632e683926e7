"""Per-key aggregation of statistics, category ratios and most frequent values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cardloom.functions.aggregates import distinct_among, share_of, top_among
from cardloom.functions.numbers import nan_as_null
from cardloom.functions.text import sql_literal, quoted
from cardloom.operators.grouped import GroupedNumbers, GroupedValues
from cardloom.operators.parcels import (
    PackedRows,
    bucket_count,
    factorise_keys,
    look_up,
    lookup_result_schema,
)
from cardloom.operators.reshape import (
    count_values,
    select_columns,
    replace_nan_with_null,
)
from cardloom.operators.sampling import repeat_rows
from cardloom.operators.skew import HeavyKeys, find_heavy_keys

STATISTICS = {
    "sum": "sum({0})",
    "mean": "avg({0})",
    "min": "min({0})",
    "max": "max({0})",
    "std": "stddev_samp({0})",
    "count": "count({0})",
    "nunique": "bigint(size(collect_set({0})))",
    "top": "mode({0}, TRUE)",
}
_ZERO_WHEN_EMPTY = ("sum", "count", "nunique")
_NON_NULL_AGGREGATES = {"nunique": distinct_among, "top": top_among}
_NUMERIC_STATISTICS = ("sum", "mean", "min", "max", "std")
_NUMERIC_TYPES = ("int", "bigint", "double")
_CATEGORICAL_TYPES = {"boolean": bool, "int": int, "bigint": int, "string": str}
_ARRAY_STATISTICS = {
    "mean": "{mean}",
    "min": "array_min({0})",
    "max": "array_max({0})",
    # Clamp the mean to [min, max] so that identical values have zero deviation despite rounding error.
    "std": (
        "IF(size({0}) < 2, NULL, sqrt(transform(array(least(greatest({mean}, array_min({0})), array_max({0}))),"
        " _mean -> aggregate({0}, 0D, (_squares, _x) -> _squares + (_x - _mean) * (_x - _mean)))[0] / (size({0}) - 1)))"
    ),
}


@dataclass(frozen=True)
class Feature:
    """An output column, defined by its name, input column and aggregate expression.

    ``keeps_values`` is true if the aggregation state grows with the number of distinct values per key.
    ``value`` is the category that a ratio feature measures.
    """

    name: str
    column: str
    statistic: str
    aggregate: str
    keeps_values: bool = False
    value: bool | int | str | None = field(default=None, repr=False)


@dataclass(frozen=True)
class FeatureSpec:
    """Specification of the features to compute. All features ignore nulls and NaN.

    Attributes:
        statistics: Statistic names per column, from ``STATISTICS`` or ``custom``. Produces ``COLUMN_STATISTIC``.
        shares: Values per column whose share of its non-null values is output as ``COLUMN_VALUE_ratio``.
        tops: Columns whose mode is output as ``COLUMN_top``. Ties resolve to the smallest value.
        prefix: Prefix for every feature name.
        custom: Additional statistics, as SQL aggregate templates with ``{0}`` as the column placeholder.
        domains: Columns guaranteed to contain only the given values. Their distinct counts and modes
            are derived from the same cheap counters as their ratios.
        labels: Aliases for string values that cannot be used directly in a ratio column's name.
    """

    statistics: Mapping[str, Sequence[str]] = field(default_factory=dict)
    shares: Mapping[str, Sequence[bool | int | str]] = field(default_factory=dict)
    tops: Sequence[str] = ()
    prefix: str = ""
    custom: Mapping[str, str] = field(default_factory=dict)
    domains: Mapping[str, Sequence[bool | int | str]] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        name_counts = Counter(feature.name.lower() for feature in self.features)
        duplicate_names = sorted(
            name for name, count in name_counts.items() if count > 1
        )
        if duplicate_names:
            raise ValueError(
                f"feature names must differ in more than case: {duplicate_names}"
            )

    @property
    def features(self) -> list[Feature]:
        """All features, in output column order."""
        templates = {**STATISTICS, **self.custom}

        def build_statistic(column: str, statistic: str) -> Feature:
            if statistic not in templates:
                raise ValueError(
                    f"unknown statistic {statistic!r}; choose from {sorted(templates)}"
                )
            name = f"{self.prefix}{column}_{statistic}"
            domain_agg = _NON_NULL_AGGREGATES.get(statistic)
            if domain_agg and column in self.domains:
                return Feature(
                    name,
                    column,
                    statistic,
                    domain_agg(quoted(column), self.domains[column]),
                )
            return Feature(
                name,
                column,
                statistic,
                templates[statistic].format(quoted(column)),
                bool(domain_agg),
            )

        def build_ratio(column: str, value: bool | int | str) -> Feature:
            name = f"{self.prefix}{column}_{self.labels.get(value, value)}_ratio"
            return Feature(
                name, column, "ratio", share_of(quoted(column), value), value=value
            )

        return [
            *(
                build_statistic(column, name)
                for column, names in self.statistics.items()
                for name in names
            ),
            *(
                build_ratio(column, value)
                for column, values in self.shares.items()
                for value in values
            ),
            *(build_statistic(column, "top") for column in self.tops),
        ]

    @property
    def running_features(self) -> list[Feature]:
        """Features with fixed-size aggregation state, regardless of the number of rows per key."""
        return [feature for feature in self.features if not feature.keeps_values]

    @property
    def value_features(self) -> list[Feature]:
        """Features whose aggregation state grows with the number of distinct values per key."""
        return [feature for feature in self.features if feature.keeps_values]

    @property
    def value_columns(self) -> list[str]:
        """The input columns of ``value_features``."""
        return list(dict.fromkeys(feature.column for feature in self.value_features))

    @property
    def columns(self) -> list[str]:
        """The input columns of all features."""
        return list(dict.fromkeys(feature.column for feature in self.features))

    def suits_buckets(self, schema: StructType) -> bool:
        """Return whether ``summarise_bucket`` supports every feature. Custom statistics and implicit casts need SQL."""
        dtypes = {
            schema_field.name: schema_field.dataType.simpleString()
            for schema_field in schema
        }

        def is_supported(feature: Feature) -> bool:
            dtype = dtypes.get(feature.column)
            if feature.statistic == "ratio":
                return type(feature.value) is _CATEGORICAL_TYPES.get(dtype)
            return dtype in (
                _NUMERIC_TYPES
                if feature.statistic in _NUMERIC_STATISTICS
                else _CATEGORICAL_TYPES
            )

        return not self.custom and all(map(is_supported, self.features))


def add_features(
    entities: DataFrame, events: DataFrame, key: str, recipe: FeatureSpec
) -> DataFrame:
    """Add aggregated event features to each entity. Events without a matching entity are ignored."""
    return join_summaries(
        entities, key, [(summarise(events, key, recipe, wanted=entities), recipe)]
    )


def summarise(
    events: DataFrame,
    key: str,
    recipe: FeatureSpec,
    heavy: HeavyKeys | None = None,
    wanted: DataFrame | None = None,
    times: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Aggregate events to one row per key, for use with ``join_summaries``.

    Heavy keys are partially aggregated before any shuffle. Light keys are shuffled as raw rows: their few events
    rarely share an input file, and a partial aggregate holding value sets is several times the size of a row.

    If ``wanted`` is given, keys that are not in it may be omitted.
    ``times`` names a column with the number of identical events each row represents; ``heavy`` must account for it.
    With ``packed``, light keys of a stored table are shuffled as ``PackedRows``, which is worthwhile if all
    features are used.
    """
    if not recipe.value_features:
        return summarise_heavy_keys(events, key, recipe, times)

    def aggregate_light(df: DataFrame) -> DataFrame:
        if packed and not times and recipe.suits_buckets(df.schema):
            df = select_columns(df, dict.fromkeys([key, *recipe.columns]))
            packed_rows = PackedRows.by_key(
                df, [key], bucket_count(events, len(df.columns))
            )
            return packed_rows.apply(
                partial(summarise_bucket, key, recipe),
                summary_schema(key, recipe, df.schema),
            )
        if wanted is not None:
            df = df.join(wanted, key, "left_semi")
        df = df.repartition(key)
        if times:
            df = df.selectExpr(
                "*", f"explode(array_repeat(0, int({quoted(times)}))) AS _copy"
            )
        return summarise_light_keys(df, key, recipe)

    heavy = heavy or find_heavy_keys(events, [key])
    return heavy.route(
        events, aggregate_light, lambda df: summarise_heavy_keys(df, key, recipe, times)
    )


def summarise_light_keys(events: DataFrame, key: str, recipe: FeatureSpec) -> DataFrame:
    """Compute features for keys that fit in one task, from events already partitioned by key.

    Min, max and standard deviation are computed from each key's collected values. Wide aggregations get no
    whole-stage codegen, and without it, updating their buffers per event costs far more than appending to one list.
    """
    dtypes = dict(events.dtypes)

    def to_array_aggregate(feature: Feature) -> Feature:
        template = feature.statistic not in recipe.custom and _ARRAY_STATISTICS.get(
            feature.statistic
        )
        if not template or dtypes.get(feature.column) not in _NUMERIC_TYPES:
            return feature
        column = quoted(feature.column)
        mean_expr = f"try_divide(sum(double({column})), size(collect_list({column})))"
        return replace(
            feature,
            aggregate=template.format(f"collect_list({column})", mean=mean_expr),
        )

    return aggregate_features(
        events, key, [to_array_aggregate(feature) for feature in recipe.features]
    )


def summarise_bucket(key: str, recipe: FeatureSpec, events: pa.Table) -> pa.Table:
    """Compute the same features as ``summarise_light_keys`` for one bucket of events, column by column."""
    key_codes = factorise_keys(events, [key])
    sort_order = np.argsort(key_codes, kind="stable")
    group_ids = key_codes[sort_order]
    features = recipe.features
    unique_keys = events[key].take(
        sort_order[np.flatnonzero(np.diff(group_ids, prepend=-1))]
    )
    results = {key: unique_keys} | dict.fromkeys(feature.name for feature in features)
    is_sorted = np.array_equal(group_ids, key_codes)
    for name in recipe.columns:
        column = (
            events[name] if is_sorted else events[name].take(sort_order)
        ).combine_chunks()
        aggregators = {}
        for feature in (feature for feature in features if feature.column == name):
            aggregator_cls = (
                GroupedNumbers
                if feature.statistic in _NUMERIC_STATISTICS
                else GroupedValues
            )
            if aggregator_cls not in aggregators:
                aggregators[aggregator_cls] = aggregator_cls(
                    column, group_ids, len(unique_keys)
                )
            agg_func = getattr(aggregators[aggregator_cls], feature.statistic)
            results[feature.name] = (
                agg_func(feature.value) if feature.statistic == "ratio" else agg_func()
            )
    return pa.table(results)


def summary_schema(key: str, recipe: FeatureSpec, events: StructType) -> StructType:
    """Return the output schema of ``summarise_bucket``."""

    def build_field(feature: Feature) -> StructField:
        input_type = events[feature.column].dataType
        if feature.statistic in ("min", "max", "top") or (
            feature.statistic == "sum" and input_type == DoubleType()
        ):
            return StructField(feature.name, input_type)
        return StructField(
            feature.name,
            LongType() if feature.statistic in _ZERO_WHEN_EMPTY else DoubleType(),
        )

    return StructType([events[key], *map(build_field, recipe.features)])


def aggregate_features(
    events: DataFrame, key: str, features: Sequence[Feature]
) -> DataFrame:
    """Compute features in a single aggregation, which buffers each key's distinct values if a feature needs them."""
    agg_exprs = [
        F.expr(f"{feature.aggregate} AS {quoted(feature.name)}") for feature in features
    ]
    return replace_nan_with_null(events).groupBy(key).agg(*agg_exprs)


def summarise_heavy_keys(
    events: DataFrame, key: str, recipe: FeatureSpec, times: str | None = None
) -> DataFrame:
    """Compute features using only fixed-size aggregation state, so that one key can be spread across the cluster.

    Distinct counts and modes are derived from a table with one row per key, column and value.
    """
    expanded_events = repeat_rows(events, times) if times else events
    if not recipe.value_features:
        return aggregate_features(expanded_events, key, recipe.features)
    counts = count_values(
        replace_nan_with_null(events), recipe.value_columns, by=[key], times=times
    )
    summary = value_features(counts, key, recipe, dict(events.dtypes))
    if not recipe.running_features:
        return summary
    return aggregate_features(expanded_events, key, recipe.running_features).join(
        summary, key, "left"
    )


def value_features(
    counts: DataFrame, key: str, recipe: FeatureSpec, dtypes: Mapping[str, str]
) -> DataFrame:
    """Compute distinct counts and modes per key from ``count_values`` output and the counted columns' types."""
    column_stats = counts.groupBy(key, "column_name").agg(
        F.expr("count(*) AS nunique"), F.expr("min(struct(-rows, value)).value AS top")
    )

    def build_pivot_expr(feature: Feature) -> str:
        value_expr = (
            "nunique"
            if feature.statistic == "nunique"
            else f"top.{quoted(dtypes[feature.column])}"
        )
        return f"max({value_expr}) FILTER (WHERE column_name = {sql_literal(feature.column)})"

    return column_stats.groupBy(key).agg(
        *[
            F.expr(f"{build_pivot_expr(feature)} AS {quoted(feature.name)}")
            for feature in recipe.value_features
        ]
    )


def join_summaries(
    entities: DataFrame,
    key: str,
    summaries: Sequence[tuple[DataFrame, FeatureSpec]],
    num_buckets: int | None = None,
) -> DataFrame:
    """Left join summaries to the entities and apply ``finalise_features``.

    If ``num_buckets`` is given, it must be sized for the largest input. All inputs are then shuffled as
    ``PackedRows``, and only once regardless of how often the result is read.
    """
    joined = entities
    inputs = [entities, *(summary for summary, _ in summaries)]
    if num_buckets:
        left, *lookups = (PackedRows.by_key(df, [key], num_buckets) for df in inputs)
        joined = replace(left, reused=True).apply(
            partial(look_up, key), lookup_result_schema(key, *inputs), *lookups
        )
    else:
        # Force a sort-merge join: a stored summary looks small when compressed, but is too wide to broadcast.
        for summary in inputs[1:]:
            joined = joined.join(summary.hint("merge"), key, "left")
    feature_exprs = [
        expr
        for summary, recipe in summaries
        for expr in finalise_features(summary, recipe)
    ]
    return joined.selectExpr(*map(quoted, entities.columns), *feature_exprs)


def finalise_features(summary: DataFrame, recipe: FeatureSpec) -> list[str]:
    """Return SQL expressions that fill null sums and counts with 0 and replace NaN results with null."""
    dtypes = dict(summary.dtypes)

    def build_output_expr(feature: Feature) -> str:
        expr = quoted(feature.name)
        if feature.statistic in _ZERO_WHEN_EMPTY:
            expr = f"coalesce({expr}, 0)"
        if dtypes[feature.name] == "double" and feature.statistic not in (
            "min",
            "max",
            "ratio",
        ):
            expr = nan_as_null(expr)
        return f"{expr} AS {quoted(feature.name)}"

    return [build_output_expr(feature) for feature in recipe.features]
