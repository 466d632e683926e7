"""Correlations among card features and with the loyalty score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardloom.catalog import job
from cardloom.operators.correlation import (
    correlation_matrix,
    mirror_pairs,
    rank_correlations,
    target_correlations,
)
from cardloom.operators.reshape import numeric_columns
from cardloom.plans.features.cards import card_features, raw_card_features
from cardloom.plans.features.recipes import CARD_CATEGORIES, RAW_CONTINUOUS
from cardloom.plans.model_inputs.labels import COHORT, NORMAL, OUTLIER
from cardloom.sources.scratch import store

EXPLORED_COLUMNS = (
    "target",
    *(name for name in RAW_CONTINUOUS if name != "purchase_amount_count"),
)
COHORT_COLUMNS = (*CARD_CATEGORIES, "target", *RAW_CONTINUOUS)


def rank_by_target_correlation(cards: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns by their signed correlation with the loyalty score, in descending order."""
    return rank_correlations(
        target_correlations(cards, columns, "target")
    ).withColumnRenamed("rows", "cards")


def compute_pairwise_correlations(
    cards: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the correlation and sample size (``cards``) for each unordered pair of columns."""
    return correlation_matrix(cards, columns).selectExpr(
        "col_a", "col_b", "rows AS cards", "corr"
    )


def compare_cohort_correlations(cards: DataFrame) -> DataFrame:
    """Compute the correlation matrices of the normal and outlier cohorts, and their difference, in one scan."""
    matrices = correlation_matrix(cards, COHORT_COLUMNS, COHORT, [NORMAL, OUTLIER])
    pairs = matrices.groupBy("col_a", "col_b").agg(
        expr(f"max(corr) FILTER (WHERE cohort = '{NORMAL}') AS normal_corr"),
        expr(f"max(corr) FILTER (WHERE cohort = '{OUTLIER}') AS outlier_corr"),
    )
    return mirror_pairs(
        pairs.withColumn("difference", expr("normal_corr - outlier_corr"))
    )


@job
def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full correlation matrix of the loyalty score and the continuous raw card features."""
    return mirror_pairs(
        compute_pairwise_correlations(
            raw_card_features(spark, data_dir), EXPLORED_COLUMNS
        )
    )


@job
def cohort_correlation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw feature correlations between normal and outlier cards."""
    return compare_cohort_correlations(raw_card_features(spark, data_dir))


@job
def wide_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the wide features by correlation with the loyalty score, from most positive to most negative.

    Boolean flags are treated as 0 and 1. Each correlation uses only the cards where that feature is finite.
    """
    cards = store(card_features(spark, data_dir))
    return rank_by_target_correlation(cards, numeric_columns(cards))


@job
def wide_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one triangle of the wide feature correlation matrix. Values near 1 or -1 indicate redundant features."""
    cards = card_features(spark, data_dir)
    return compute_pairwise_correlations(cards, numeric_columns(cards))
