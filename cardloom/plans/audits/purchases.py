"""Audits of purchases with no matching card, cards with no purchases, and duplicate purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from cardloom.catalog import job
from cardloom.operators.duplicates import find_duplicates
from cardloom.operators.reshape import replace_nan_with_null
from cardloom.sources.schemas import PURCHASE_FIELDS
from cardloom.sources.tables import read_all_cards, read_all_purchases


@job
def card_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards and purchases, grouped by which card tables and purchase tables contain the card."""
    cards = read_all_cards(spark, data_dir).selectExpr("card_id", "dataset AS source")
    card_sources = (
        read_all_purchases(spark, data_dir)
        .select("card_id", "source")
        .unionByName(cards)
    )
    counts_per_card = card_sources.groupBy("card_id").agg(
        *[
            count_if(col("source") == name).alias(name)
            for name in ("train", "test", "historical", "new")
        ]
    )
    listing_expr = """CASE WHEN train > 0 AND test > 0 THEN 'both'
                      WHEN train > 0 THEN 'train' WHEN test > 0 THEN 'test' ELSE 'unlisted' END"""
    return counts_per_card.groupBy(
        expr(listing_expr).alias("listing"),
        expr("historical > 0").alias("has_historical"),
        expr("new > 0").alias("has_new"),
    ).agg(
        count("*").alias("cards"),
        F.sum("historical").alias("historical_purchases"),
        F.sum("new").alias("new_purchases"),
    )


@job
def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate purchases, which inflate statistics.

    A duplicate matches an earlier purchase from the same source on every column except ``txn_id``.
    """
    purchases = replace_nan_with_null(read_all_purchases(spark, data_dir))
    duplicates = find_duplicates(purchases, ["source", *PURCHASE_FIELDS], "txn_id")
    return duplicates.select(
        "source", "txn_id", "first_txn_id", "card_id", "purchase_date"
    )
