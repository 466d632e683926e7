"""Purchase features per merchant and per card-merchant pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from cardloom.catalog import job
from cardloom.operators.rollup import STATISTICS, add_features
from cardloom.operators.skew import find_heavy_keys
from cardloom.plans.features.recipes import MERCHANT_PURCHASE_RECIPE
from cardloom.plans.preparation.merchants import BAND_COLUMNS, read_clean_merchants
from cardloom.plans.preparation.purchases import (
    GAP_KEYS,
    MERCHANT_GAP,
    add_elapsed,
    build_purchase_gaps,
)
from cardloom.sources.tables import read_table


@job
def merchant_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned merchant's historical purchase aggregates alongside its self-reported bands."""
    merchants = read_clean_merchants(spark, data_dir).select(
        "merchant_id", *BAND_COLUMNS
    )
    purchases = read_table(spark, data_dir, "historical_transactions").filter(
        "merchant_id IS NOT NULL"
    )
    return add_features(merchants, purchases, "merchant_id", MERCHANT_PURCHASE_RECIPE)


@job
def card_merchant_repeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of the seconds between purchases for each card-merchant pair with repeat purchases."""
    group_keys = GAP_KEYS[MERCHANT_GAP]
    purchases = read_table(spark, data_dir, "historical_transactions").filter(
        "merchant_id IS NOT NULL"
    )
    purchase_times = add_elapsed(purchases).select(
        "txn_id", *group_keys, "purchase_Elapsed"
    )
    gaps = build_purchase_gaps(MERCHANT_GAP).add(
        purchase_times, find_heavy_keys(purchases, group_keys)
    )
    agg_exprs = [
        expr(STATISTICS[name].format(MERCHANT_GAP)).alias(f"gap_{name}")
        for name in ("sum", "mean", "min", "max", "std")
    ]
    return (
        gaps.groupBy(*group_keys)
        .agg(count("*").alias("purchases"), *agg_exprs)
        .filter("purchases > 1")
    )
