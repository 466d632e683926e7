"""Deduplicate merchant records into one valid row per merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardloom.catalog import job
from cardloom.functions.aggregates import first_non_null, summarise_flag, highest_level
from cardloom.functions.numbers import nan_as_null
from cardloom.sources.outputs import Output
from cardloom.sources.schemas import MERCHANT_FIELDS
from cardloom.sources.tables import read_table

# Sales and purchase bands, from lowest to highest.
BANDS = ("E", "D", "C", "B", "A")
BAND_COLUMNS = ("most_recent_sales_range", "most_recent_purchases_range")

# Records missing the three-month sales average are incomplete and are dropped during cleaning.
IS_VALID_RECORD = f"{nan_as_null('avg_sales_lag3')} IS NOT NULL"

# Location is missing for too many merchants to be useful; purchases have their own location columns.
_LOCATION_COLUMNS = ("city_id", "state_id", "category_2")
# In-memory size of a cleaned row, excluding its id, rounded up.
_CLEAN_ROW_BYTES = 256


def consolidate_merchants(records: DataFrame) -> DataFrame:
    """Aggregate each merchant's valid records into one row. ``records`` may be a streaming DataFrame."""
    attributes = [
        name
        for name in MERCHANT_FIELDS
        if name not in ("merchant_id", *_LOCATION_COLUMNS)
    ]
    agg_exprs = [expr(f"{_build_merge_expr(name)} AS {name}") for name in attributes]
    return records.filter(IS_VALID_RECORD).groupBy("merchant_id").agg(*agg_exprs)


def _build_merge_expr(column: str) -> str:
    if column in ("merchant_category_id", "subsector_id"):
        return first_non_null(column, "row_id")
    if column in ("category_1", "category_4"):
        return summarise_flag(column)
    if column in BAND_COLUMNS:
        return highest_level(column, BANDS)
    if MERCHANT_FIELDS[column] == "double":
        return nan_as_null(f"avg({nan_as_null(column)})")
    return f"max({column})"


def estimate_max_clean_bytes(records: DataFrame) -> int:
    """Return an upper bound on the cleaned merchants' size in bytes. Only the id has unbounded length."""
    return records.selectExpr(
        f"coalesce(sum(octet_length(merchant_id) + {_CLEAN_ROW_BYTES}), 0)"
    ).first()[0]


def read_clean_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the merchants in ``data_dir`` without materializing the result."""
    return consolidate_merchants(read_table(spark, data_dir, "merchants"))


@job
def clean_merchants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per merchant with a valid record.

    Duplicates are resolved by taking the mean of measures, the maximum of group ids, month counts and
    bands, the first non-null category and subsector ids, and 'Both' for flags with conflicting values.
    """
    return Output(spark, output).table(
        "merchants", read_clean_merchants(spark, data_dir)
    )
