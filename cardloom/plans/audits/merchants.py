"""Audits of duplicate merchant records and of consistency between merchants and purchases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from cardloom.catalog import job
from cardloom.operators.duplicates import find_conflicts, find_duplicates
from cardloom.operators.numbering import slice_rows
from cardloom.operators.reshape import stack_frames
from cardloom.operators.skew import find_heavy_keys, lookup_join
from cardloom.plans.preparation.merchants import IS_VALID_RECORD, read_clean_merchants
from cardloom.plans.preparation.purchases import SHARED_ATTRIBUTES, join_merchants
from cardloom.sources.outputs import Output
from cardloom.sources.schemas import MERCHANT_FIELDS
from cardloom.sources.tables import (
    read_all_purchases,
    read_purchase_sources,
    read_table,
)


@job
def merchant_duplicate_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return duplicate merchant records, each referencing the merchant's first record by ``first_row_id``.

    These rows would fan out purchases in a join with the raw table. Also reports the total record count and the
    number of distinct merchant IDs.
    """
    merchants = read_table(spark, data_dir, "merchants")
    totals = merchants.selectExpr(
        "count(*) AS records", "count(DISTINCT merchant_id) AS merchant_ids"
    )
    Output(spark, output).report("merchant_totals", totals.first().asDict())
    return find_duplicates(merchants, ["merchant_id"], "row_id").select(
        "row_id", "first_row_id", *MERCHANT_FIELDS
    )


@job
def merchant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with conflicting values for each merchant that has multiple records."""
    attributes = [name for name in MERCHANT_FIELDS if name != "merchant_id"]
    return find_conflicts(
        read_table(spark, data_dir, "merchants"), "merchant_id", attributes
    )


@job
def merchant_row_slices(
    spark: SparkSession,
    data_dir: str,
    picked: Sequence[int] = (4182, 4183),
    rows: int = 5,
) -> DataFrame:
    """Return the first and last ``rows`` records of the merchant file, and those at the ``picked`` positions."""
    slices = {"head": range(rows), "tail": range(-rows, 0), "picked": picked}
    return slice_rows(read_table(spark, data_dir, "merchants"), "row_id", slices)


@job
def merchant_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by merchant match status: matched, missing ID, unknown ID or dropped during cleaning."""
    purchases = read_all_purchases(spark, data_dir).select(
        "source", "txn_id", "card_id", "merchant_id"
    )
    merchants = (
        read_table(spark, data_dir, "merchants")
        .groupBy("merchant_id")
        .agg(expr(f"IF(bool_or({IS_VALID_RECORD}), 'matched', 'dropped') AS status"))
    )
    status_counts = (
        lookup_join(
            purchases, merchants, find_heavy_keys(purchases, ["merchant_id"]), "txn_id"
        )
        .withColumn(
            "status",
            expr("coalesce(status, IF(merchant_id IS NULL, 'no_id', 'unknown'))"),
        )
        .groupBy("source", "status")
        .agg(
            count("*").alias("purchases"),
            count_distinct("card_id").alias("cards"),
            count_distinct("merchant_id").alias("merchant_ids"),
        )
    )
    return status_counts.withColumn(
        "share", expr("purchases / sum(purchases) OVER (PARTITION BY source)")
    )


@job
def merchant_attribute_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three attributes shared by each purchase and its cleaned merchant record.

    Enrichment keeps both versions; this shows whether both are needed. Comparisons involving a null count as
    ``undecided``, and purchases without a cleaned merchant record are excluded.
    """
    merchants = read_clean_merchants(spark, data_dir).withColumn("matched", lit(True))

    def build_counts_expr(attribute: str) -> str:
        is_equal = f"({attribute}_transaction = {attribute}_merchant)"
        return (
            f"struct('{attribute}' AS attribute, count_if({is_equal}) AS agreeing, "
            f"count_if(NOT {is_equal}) AS differing, count_if({is_equal} IS NULL) AS undecided)"
        )

    def compare_attributes(purchases: DataFrame) -> DataFrame:
        matched = join_merchants(purchases, merchants).filter("matched")
        counts = matched.selectExpr(
            f"array({', '.join(map(build_counts_expr, SHARED_ATTRIBUTES))}) AS tallies"
        )
        return counts.selectExpr("inline(tallies)")

    sources = read_purchase_sources(spark, data_dir)
    counts = stack_frames(
        {
            source: compare_attributes(purchases)
            for source, purchases in sources.items()
        },
        "source",
    )
    return counts.withColumn(
        "agreement", expr("try_divide(agreeing, agreeing + differing)")
    )
