"""Analysis of recurring purchase amounts. A few amounts dominate the table, so it starts from per-amount counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from cardloom.catalog import job
from cardloom.functions.numbers import finite_or_null, nan_as_null, sign_label
from cardloom.operators.distributions import histogram, scott_bins
from cardloom.operators.duplicates import add_frequency
from cardloom.operators.reshape import pad_groups
from cardloom.sources.outputs import Output
from cardloom.sources.scratch import store
from cardloom.sources.tables import read_table

# An amount is recurring if it appears in more than this many purchases.
RARE_AMOUNT_LIMIT = 10


def count_amounts(purchases: DataFrame) -> DataFrame:
    """Count purchases per ``purchase_amount`` and label its sign as ``side``. Supports streaming DataFrames."""
    amount = expr(nan_as_null("purchase_amount")).alias("purchase_amount")
    counts = purchases.groupBy(amount).agg(count("*").alias("purchases"))
    return counts.selectExpr(
        "purchase_amount", f"{sign_label('purchase_amount')} AS side", "purchases"
    )


def filter_recurring_amounts(counts: DataFrame) -> DataFrame:
    """Filter the output of ``count_amounts`` to finite, non-zero, recurring amounts."""
    return counts.filter(
        f"{finite_or_null('purchase_amount')} != 0 AND purchases > {RARE_AMOUNT_LIMIT}"
    )


def summarise_recurrence(counts: DataFrame) -> DataFrame:
    """Count purchases and distinct amounts per ``side``, both overall and for recurring amounts only."""
    is_recurring = f"purchase_amount IS NOT NULL AND purchases > {RARE_AMOUNT_LIMIT}"
    return (
        pad_groups(counts, "side", ["positive", "negative", "zero", "missing"])
        .groupBy("side")
        .agg(
            expr("sum(coalesce(purchases, 0)) AS purchases"),
            expr("count(purchase_amount) AS amounts"),
            expr(f"sum(IF({is_recurring}, purchases, 0)) AS frequent_purchases"),
            expr(f"count_if({is_recurring}) AS frequent_amounts"),
        )
    )


@job
def frequent_amount_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and distinct amounts per sign, before and after filtering out rare amounts."""
    return summarise_recurrence(
        count_amounts(read_table(spark, data_dir, "historical_transactions"))
    )


@job
def amount_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode historical purchases by adding ``counts_dv``, the number with exactly the same amount."""
    purchases = read_table(spark, data_dir, "historical_transactions")
    return add_frequency(purchases, "purchase_amount", "counts_dv", "txn_id")


@job
def recurring_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical purchases with a finite, non-zero, recurring amount, adding its sign as ``side``."""
    encoded = amount_frequency_encode(spark, data_dir)
    recurring = encoded.filter(
        f"{finite_or_null('purchase_amount')} != 0 AND counts_dv > {RARE_AMOUNT_LIMIT}"
    )
    return recurring.selectExpr(f"{sign_label('purchase_amount')} AS side", "*")


@job
def purchase_amount_histograms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute histograms of recurring positive and negative amounts, using Scott's rule for bin widths."""
    counts = store(
        count_amounts(read_table(spark, data_dir, "historical_transactions"))
    )
    summary_rows = (
        summarise_recurrence(counts)
        .filter("side IN ('positive', 'negative')")
        .collect()
    )
    filter_stats = {
        row.side: {"before": row.purchases, "after": row.frequent_purchases}
        for row in summary_rows
    }
    Output(spark, output).report("frequency_filter", filter_stats)

    values = filter_recurring_amounts(counts).selectExpr(
        "side AS feature", "purchase_amount AS value", "purchases"
    )
    bin_counts = histogram(
        values, scott_bins(values, weight="purchases"), weight="purchases"
    )
    return bin_counts.selectExpr(
        "feature AS side", "bin", "lower_edge", "upper_edge", "rows AS purchases"
    )
