"""Raw feature distributions for the training cards, overall and among outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardloom.catalog import job
from cardloom.operators.correlation import mirror_pairs
from cardloom.operators.distributions import (
    density_curves,
    freedman_diaconis_bins,
    histogram,
)
from cardloom.operators.quantiles import Summary, exact_quantiles, summarise_features
from cardloom.operators.reshape import (
    count_values,
    melt_numbers,
    melt_values,
    create_local_frame,
    cast_values_to_string,
)
from cardloom.operators.rollup import FeatureSpec
from cardloom.plans.exploration.correlations import (
    COHORT_COLUMNS,
    EXPLORED_COLUMNS,
    compute_pairwise_correlations,
    rank_by_target_correlation,
)
from cardloom.plans.features.cards import raw_card_features
from cardloom.plans.features.recipes import RAW_CATEGORICAL
from cardloom.plans.model_inputs.labels import COHORT, IS_EXTREME
from cardloom.sources.outputs import Output
from cardloom.sources.scratch import store

_MEAN_FEATURE_SPEC = FeatureSpec(
    statistics=dict.fromkeys(
        ("purchase_amount", "installments", "month_lag"), ("mean",)
    )
)
PLOTTED_COLUMNS = ("target", *(feature.name for feature in _MEAN_FEATURE_SPEC.features))


@job
def card_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the loyalty score and the per-card mean amount, installments and month lag."""
    return _histograms(
        *_plotted_values(store(raw_card_features(spark, data_dir, _MEAN_FEATURE_SPEC)))
    )


@job
def card_feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves for the same four columns as ``card_feature_histograms``."""
    return density_curves(
        *_plotted_values(store(raw_card_features(spark, data_dir, _MEAN_FEATURE_SPEC)))
    )


@job
def card_feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training cards for each value of each categorical feature."""
    return _value_counts(raw_card_features(spark, data_dir))


@job
def explore_training_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all exploratory tables for the training cards and return the features ranked by target correlation.

    Features are computed once. The output tables are ``ranking``, ``correlations``, ``value_counts``,
    ``histograms`` and ``density_curves``.
    """
    folder = Output(spark, output)
    cards = store(raw_card_features(spark, data_dir))
    values, summaries = _plotted_values(cards)
    tables = {
        "ranking": rank_by_target_correlation(cards, EXPLORED_COLUMNS),
        "correlations": mirror_pairs(
            compute_pairwise_correlations(cards, EXPLORED_COLUMNS)
        ),
        "value_counts": _value_counts(cards),
        "histograms": _histograms(values, summaries),
        "density_curves": density_curves(values, summaries),
    }
    return folder.tables(tables)["ranking"]


@job
def outlier_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card count, outlier count, outlier rate and mean target for each categorical feature value."""
    values = melt_values(
        raw_card_features(spark, data_dir),
        ["month_lag_max", *RAW_CATEGORICAL],
        ["target"],
    )
    category_stats = (
        values.filter("value IS NOT NULL")
        .groupBy(col("column_name").alias("feature"), "value")
        .agg(
            expr("count(*) AS cards"),
            expr(f"count_if({IS_EXTREME}) AS outliers"),
            expr(f"count_if({IS_EXTREME}) / count(*) AS outlier_rate"),
            expr("avg(target) AS target_mean"),
        )
    )
    return cast_values_to_string(category_stats)


@job
def cohort_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and the exact median of each numeric raw feature for normal and outlier cards."""
    cards = store(
        raw_card_features(spark, data_dir).selectExpr(
            f"{COHORT} AS cohort", *COHORT_COLUMNS
        )
    )
    values = melt_numbers(cards, COHORT_COLUMNS, ["cohort"]).selectExpr(
        "cohort || ' ' || feature AS feature", "value"
    )
    summaries = summarise_features(values)
    medians = exact_quantiles(values, summaries, [0.5])
    rows = [
        (
            *name.split(" "),
            stats.count,
            stats.mean,
            stats.std,
            stats.minimum,
            *medians.get(name, [None]),
            stats.maximum,
        )
        for name, stats in summaries.items()
    ]
    stats_schema = (
        "mean double, std double, minimum double, median double, maximum double"
    )
    return create_local_frame(
        spark, rows, f"cohort string, feature string, cards bigint, {stats_schema}"
    )


def _plotted_values(cards: DataFrame) -> tuple[DataFrame, dict[str, Summary]]:
    values = melt_numbers(cards, PLOTTED_COLUMNS)
    return values, summarise_features(values)


def _histograms(values: DataFrame, summaries: Mapping[str, Summary]) -> DataFrame:
    return histogram(
        values, freedman_diaconis_bins(values, summaries)
    ).withColumnRenamed("rows", "cards")


def _value_counts(cards: DataFrame) -> DataFrame:
    counts = cast_values_to_string(count_values(cards, RAW_CATEGORICAL))
    return counts.selectExpr("column_name AS feature", "value", "rows AS cards")
