"""Single-pass estimates from mergeable sketches, for when exact counts and quantiles are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from cardloom.catalog import job
from cardloom.functions.calendar import month_start
from cardloom.functions.numbers import finite_or_null
from cardloom.functions.text import sql_literals
from cardloom.operators.reshape import melt_numbers, pad_groups
from cardloom.plans.features.cards import card_features
from cardloom.plans.features.recipes import RAW_PURCHASE_RECIPE
from cardloom.plans.model_inputs.columns import CONTINUOUS_INPUTS
from cardloom.sources.scratch import store_numbers
from cardloom.sources.tables import read_all_purchases, read_table

# Minimum share of all purchases for an amount to be common. The sketch error is under 0.03% of all purchases.
COMMON_AMOUNT_SHARE = 0.0015
_MAX_TRACKED_AMOUNTS = 10_000
# Per-partition sketches are combined into this many groups before the final merge.
_MERGE_GROUPS = 64


def _build_hll_sketch(*columns: str, precision: int) -> Column:
    """Build a HyperLogLog sketch with ``2 ** precision`` registers, stored as a compact list at low cardinality.

    Inputs are hashed because the sketch ignores empty strings. Rows with a null in any of the columns are skipped.
    """
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return hll_sketch_agg(when(expr(all_not_null), xxhash64(*columns)), precision)


@job
def approx_card_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five ``_nunique`` features of each training card with HyperLogLog (about 2% error)."""
    input_cols = {
        feature.name: feature.column
        for feature in RAW_PURCHASE_RECIPE.features
        if feature.statistic == "nunique"
    }
    estimates = (
        read_table(spark, data_dir, "historical_transactions")
        .groupBy("card_id")
        .agg(
            *[
                hll_sketch_estimate(
                    _build_hll_sketch(input_cols[name], precision=12)
                ).alias(name)
                for name in input_cols
            ]
        )
    )
    return (
        read_table(spark, data_dir, "train_cards")
        .select("card_id")
        .join(estimates, "card_id", "left")
        .fillna(0)
    )


@job
def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards, merchants and card-merchant pairs per source, monthly and overall (about 1% error).

    The overall estimates merge the monthly sketches, so purchases are scanned only once.
    """
    keys = {
        "cards": ["card_id"],
        "merchant_ids": ["merchant_id"],
        "pairs": ["card_id", "merchant_id"],
    }
    monthly_sketches = (
        read_all_purchases(spark, data_dir)
        .groupBy("source", expr(month_start("purchase_date")).alias("month"))
        .agg(
            count("*").alias("purchases"),
            *[
                _build_hll_sketch(*columns, precision=14).alias(name)
                for name, columns in keys.items()
            ],
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", expr("explode(array(left(string(month), 7), 'all'))")
        )
        .groupBy("source", "period")
        .agg(
            F.sum("purchases").alias("purchases"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys],
        )
    )


@job
def approx_common_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which amounts make up at least 0.15% of historical purchases, shuffling only top-k sketches."""
    purchases = read_table(spark, data_dir, "historical_transactions")
    # Adding zero normalises -0.0 to 0.0.
    amounts = purchases.selectExpr(
        f"{finite_or_null('purchase_amount')} + 0D AS amount"
    ).dropna()
    sketches = (
        amounts.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(amount, {_MAX_TRACKED_AMOUNTS}) AS sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input produces no rows instead of an invalid sketch.
    return (
        sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_AMOUNTS}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_AMOUNTS}))"
        )
        .filter(f"count >= total * {COMMON_AMOUNT_SHARE}")
        .selectExpr("item AS purchase_amount", "count AS purchases")
    )


@job
def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every continuous model input. Each is an observed value within 0.05% rank error."""
    percents = (25, 50, 75)
    features = store_numbers(
        card_features(spark, data_dir, packed=True).selectExpr(*CONTINUOUS_INPUTS)
    )
    values = melt_numbers(features, CONTINUOUS_INPUTS)
    quartiles = percentile_approx(
        "value", [percent / 100 for percent in percents], 2_000
    )
    return (
        pad_groups(values, "feature", CONTINUOUS_INPUTS)
        .groupBy("feature")
        .agg(count("value").alias("cards"), quartiles.alias("quartiles"))
        .selectExpr(
            "*", f"posexplode(array({sql_literals(percents)})) AS (place, percent)"
        )
        .selectExpr("feature", "percent", "cards", "quartiles[place] AS value")
    )
