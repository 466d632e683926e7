"""Table-level and column-level data profiling of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardloom.catalog import job
from cardloom.functions.numbers import finite_or_null
from cardloom.functions.text import quoted
from cardloom.operators.numbering import number_rows
from cardloom.operators.reshape import (
    count_values,
    melt_values,
    stack_frames,
    cast_values_to_string,
    pad_groups,
    replace_nan_with_null,
)
from cardloom.plans.features.recipes import CARD_CATEGORIES
from cardloom.sources.schemas import PURCHASE_SOURCES, RAW_TABLES
from cardloom.sources.tables import read_table

PURCHASE_CATEGORIES = (
    "authorized_flag",
    "category_1",
    "category_2",
    "category_3",
    "merchant_id",
    "merchant_category_id",
    "subsector_id",
    "city_id",
    "state_id",
)


@job
def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, distinct cards and distinct merchants in each raw table."""

    def profile_table(df: DataFrame) -> DataFrame:
        def count_distinct_expr(key: str) -> str:
            return f"count(DISTINCT {key})" if key in df.columns else "bigint(NULL)"

        return df.selectExpr(
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"{count_distinct_expr('card_id')} AS distinct_cards",
            f"{count_distinct_expr('merchant_id')} AS distinct_merchants",
        )

    return stack_frames(
        {name: profile_table(read_table(spark, data_dir, name)) for name in RAW_TABLES},
        "table_name",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's missing, infinite and exact distinct counts and its finite min and max in one scan."""
    counts = (
        melt_values(replace_nan_with_null(df), df.columns)
        .groupBy("column_name", "value")
        .count()
    )
    numeric_types = [
        dtype
        for dtype in counts.schema["value"].dataType.names
        if dtype in ("int", "bigint", "double")
    ]
    numeric_expr = f"coalesce({''.join(f'double(value.{quoted(dtype)}), ' for dtype in numeric_types)}double(NULL))"
    values = counts.selectExpr(
        "column_name",
        "value IS NOT NULL AS present",
        f"{numeric_expr} AS number",
        "count",
    )
    return (
        pad_groups(values, "column_name", df.columns)
        .groupBy("column_name")
        .agg(
            expr("sum(IF(NOT present, count, 0)) AS missing_rows"),
            expr("sum(IF(abs(number) = double('inf'), count, 0)) AS infinite_rows"),
            expr("count_if(present) AS distinct_values"),
            expr(f"min({finite_or_null('number')}) AS min_value"),
            expr(f"max({finite_or_null('number')}) AS max_value"),
        )
    )


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, infinities, cardinality and range of every raw column to guide cleaning."""
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name)) for name in RAW_TABLES
    }
    return stack_frames(profiles, "table_name")


@job
def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each categorical column with their sort position and row count."""
    categorical = {"train_cards": CARD_CATEGORIES} | dict.fromkeys(
        PURCHASE_SOURCES.values(), PURCHASE_CATEGORIES
    )
    counts = {
        name: count_values(read_table(spark, data_dir, name), columns)
        for name, columns in categorical.items()
    }
    ranked = number_rows(
        stack_frames(counts, "table_name"),
        ["value"],
        within=["table_name", "column_name"],
    )
    return cast_values_to_string(ranked).selectExpr(
        "table_name", "column_name", "value", "position", "rows AS row_count"
    )
