"""Duplicate key and value detection. Groups are pre-aggregated before any shuffle and joined back with salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, xxhash64

from cardloom.functions.text import sql_literal, quoted
from cardloom.operators.reshape import replace_nan_with_null
from cardloom.operators.skew import (
    find_heavy_keys,
    find_heavy_keys_from_counts,
    lookup_join,
)
from cardloom.sources.scratch import store


def find_duplicates(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """Return rows that duplicate an earlier row on ``columns``, with the first row's id as ``first_<row_id>``.

    Earlier means a smaller ``row_id``, and comparisons are null-safe. Duplicates are rare in most tables, so
    hashes are counted first and only rows with a repeated hash are compared in full.
    """
    first_id_col = f"first_{row_id}"
    hashed_df = df.withColumn("_hash", xxhash64(*columns))
    counts_df = store(hashed_df.groupBy("_hash").count().filter("count > 1"))
    dup_hashes_df = counts_df.drop("count")
    heavy_keys = find_heavy_keys_from_counts(counts_df, ["_hash"])
    candidates_df = store(
        lookup_join(hashed_df, dup_hashes_df, heavy_keys, row_id, "inner")
    ).withColumn("_key", struct(*columns))
    first_ids_df = candidates_df.groupBy("_hash", col("_key").alias("_first_key")).agg(
        F.min(row_id).alias(first_id_col)
    )
    matched_df = lookup_join(
        candidates_df, first_ids_df, heavy_keys, row_id, "inner"
    ).filter("_key = _first_key")
    return matched_df.filter(col(row_id) != col(first_id_col)).drop(
        "_hash", "_key", "_first_key"
    )


def find_conflicts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``records``, ``distinct_records`` and ``conflicting_columns`` for each duplicate key.

    ``conflicting_columns`` is a sorted, comma-separated list of the columns with more than one distinct value.
    Null and NaN are treated as the same value, distinct from all others.
    """
    variants_df = (
        replace_nan_with_null(df).groupBy(key, *columns).agg(count("*").alias("_rows"))
    )

    def build_conflict_expr(name: str) -> str:
        column = quoted(name)
        has_conflict = (
            f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
        )
        return f"IF({has_conflict}, {sql_literal(name)}, NULL)"

    return (
        variants_df.groupBy(key)
        .agg(
            expr("sum(_rows) AS records"),
            expr("count(*) AS distinct_records"),
            expr(
                f"concat_ws(',', {', '.join(map(build_conflict_expr, sorted(columns)))})"
            ).alias("conflicting_columns"),
        )
        .filter("records > 1")
    )


def add_frequency(
    df: DataFrame, column: str, output_col: str, row_id: str
) -> DataFrame:
    """Add ``output_col`` with the total number of rows sharing each value of ``column``, or null if it is missing."""
    non_null_df = replace_nan_with_null(df.select(column)).filter(
        col(column).isNotNull()
    )
    counts_df = non_null_df.groupBy(column).agg(count("*").alias(output_col))
    return lookup_join(df, counts_df, find_heavy_keys(df, [column]), row_id)
