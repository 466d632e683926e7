"""Evaluation metrics for two heuristic baselines that any trained model should beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, struct

from cardloom.catalog import job
from cardloom.operators.metrics import (
    confusion_matrix,
    regression_metrics,
    threshold_metrics,
)
from cardloom.operators.rollup import FeatureSpec
from cardloom.operators.skew import find_heavy_keys, lookup_join
from cardloom.plans.features.cards import raw_card_features
from cardloom.plans.features.recipes import CARD_CATEGORIES
from cardloom.plans.model_inputs.labels import (
    OUTLIER_CONFIDENCE_THRESHOLD,
    IS_OUTLIER,
    NORMAL,
    OUTLIER,
)
from cardloom.sources.tables import read_table


@job
def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and per-cohort RMSE for predicting the mean score of cards with the same three features."""
    cards = read_table(spark, data_dir, "train_cards").withColumn(
        "kind", struct(*CARD_CATEGORIES)
    )
    group_means = cards.groupBy("kind").agg(avg("target").alias("prediction"))
    predictions = lookup_join(
        cards, group_means, find_heavy_keys(cards, ["kind"]), "card_id"
    )
    cohorts = predictions.selectExpr(
        "*", f"explode(array('all', IF({IS_OUTLIER}, 'outlier', 'normal'))) AS cohort"
    )
    metrics = regression_metrics(
        cohorts, "target", "prediction", "cohort", ["all", "outlier", "normal"]
    )
    return metrics.withColumnRenamed("rows", "cards")


@job
def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for flagging cards whose purchase decline rate exceeds 80%."""
    is_flagged = f"probability > {OUTLIER_CONFIDENCE_THRESHOLD}"
    matrix = confusion_matrix(
        _score_by_decline_rate(spark, data_dir), IS_OUTLIER, is_flagged, OUTLIER, NORMAL
    )
    return matrix.withColumnRenamed("rows", "cards")


@job
def baseline_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for flagging cards by purchase decline rate, at thresholds from 0% to 90%."""
    return threshold_metrics(
        _score_by_decline_rate(spark, data_dir),
        IS_OUTLIER,
        "probability",
        range(0, 100, 10),
    )


def _score_by_decline_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = raw_card_features(
        spark, data_dir, FeatureSpec(shares={"authorized_flag": ["N"]})
    )
    return cards.selectExpr(
        "target", "coalesce(authorized_flag_N_ratio, 0) AS probability"
    )
