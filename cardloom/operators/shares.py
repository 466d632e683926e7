"""Per-key category ratios for columns whose values are not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardloom.functions.aggregates import share_of
from cardloom.functions.text import sql_literals, quoted
from cardloom.operators.reshape import count_values, cast_values_to_string
from cardloom.operators.skew import shuffle_partitions
from cardloom.sources.scratch import store

# Up to this many distinct values are collected and counted in one aggregation. Higher cardinalities use a join.
MAX_LISTED_VALUES = 90


def value_shares(
    entities: DataFrame, events: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one ``ratio`` per entity, ``column_name`` and ``value`` seen in any event, with values cast to string.

    The ratio is the value's share of the entity's non-null values in that column, or null if it has none.
    """
    entities = entities.select(key)
    events = events.selectExpr(
        quoted(key), *[f"string({name}) AS {name}" for name in map(quoted, columns)]
    )
    domain = cast_values_to_string(count_values(events, columns)).drop("rows")
    categories = sorted(domain.limit(MAX_LISTED_VALUES + 1).collect())
    if not 0 < len(categories) <= MAX_LISTED_VALUES:
        return _shares_by_join(entities, events, key, columns, store(domain))

    ratio_exprs = ", ".join(
        share_of(quoted(column), value) for column, value in categories
    )
    summary = events.groupBy(key).agg(expr(f"array({ratio_exprs}) AS ratios"))
    column_names, values = zip(*categories)
    return (
        entities.join(summary, key, "left")
        .selectExpr(
            "*",
            f"posexplode(array({sql_literals(column_names)})) AS (place, column_name)",
        )
        .selectExpr(
            quoted(key),
            "column_name",
            f"array({sql_literals(values)})[place] AS value",
            "ratios[place] AS ratio",
        )
    )


def _shares_by_join(
    entities: DataFrame,
    events: DataFrame,
    key: str,
    columns: Sequence[str],
    domain: DataFrame,
) -> DataFrame:
    """Compute ratios by hash-bucketing entities and values, so that each task cross joins one pair of buckets."""
    counts = store(cast_values_to_string(count_values(events, columns, by=[key])))
    totals = counts.groupBy(key, "column_name").agg(F.sum("rows").alias("total"))
    num_buckets = max(2, round(shuffle_partitions(events.sparkSession) ** 0.5))
    bucket_ids = f"explode(sequence(0L, {num_buckets - 1}L))"
    left = (
        entities.selectExpr(
            "*", f"explode(array({sql_literals(columns)})) AS column_name"
        )
        .join(totals, [key, "column_name"], "left")
        .selectExpr(
            "*",
            f"pmod(xxhash64({quoted(key)}), {num_buckets}) AS key_group",
            f"{bucket_ids} AS value_group",
        )
    )
    right = domain.selectExpr(
        "*",
        f"pmod(xxhash64(value), {num_buckets}) AS value_group",
        f"{bucket_ids} AS key_group",
    )
    return (
        left.join(right, ["column_name", "key_group", "value_group"])
        .join(counts, [key, "column_name", "value"], "left")
        .selectExpr(
            quoted(key), "column_name", "value", "coalesce(rows, 0) / total AS ratio"
        )
    )
