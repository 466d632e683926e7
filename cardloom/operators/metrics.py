"""Model evaluation metrics, each computed in a single aggregation.

Results have one row for every requested group, including groups with no input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cardloom.functions.text import sql_literal, sql_literals, quoted
from cardloom.operators.reshape import pad_groups


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: str, groups: Sequence[int | str]
) -> DataFrame:
    """Compute ``rows``, ``rmse``, ``prediction_min`` and ``prediction_max`` from two numeric expressions."""
    predictions_df = df.selectExpr(
        quoted(by), f"{actual} AS actual", f"{predicted} AS predicted"
    )
    return (
        pad_groups(predictions_df, by, groups)
        .groupBy(by)
        .agg(
            expr("count(actual - predicted) AS rows"),
            expr("sqrt(avg(pow(actual - predicted, 2))) AS rmse"),
            expr("min(predicted) AS prediction_min"),
            expr("max(predicted) AS prediction_max"),
        )
    )


def classification_metrics(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: str,
    groups: Sequence[int | str],
    weight: str = "1",
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy``, ``precision`` and ``recall`` from two boolean expressions.

    Rows are weighted by ``weight``. A metric whose denominator is 0 is null.
    """
    predictions_df = df.selectExpr(
        quoted(by),
        f"{actual} AS actual",
        f"{predicted} AS predicted",
        f"{weight} AS weight",
    )
    counts_df = (
        pad_groups(predictions_df, by, groups)
        .groupBy(by)
        .agg(
            expr("sum(IF(actual AND predicted, weight, 0)) AS tp"),
            expr("sum(IF(NOT actual AND predicted, weight, 0)) AS fp"),
            expr("sum(IF(actual AND NOT predicted, weight, 0)) AS fn"),
            expr("sum(IF(NOT actual AND NOT predicted, weight, 0)) AS tn"),
        )
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
    )


def threshold_metrics(
    df: DataFrame, actual: str, probability: str, threshold_percents: Sequence[int]
) -> DataFrame:
    """Compute ``classification_metrics`` per ``threshold_percent``. Probabilities strictly above it are positive."""
    exploded_df = df.selectExpr(
        "*", f"explode(array({sql_literals(threshold_percents)})) AS threshold_percent"
    )
    predicted = f"{probability} > threshold_percent / 100"
    return classification_metrics(
        exploded_df, actual, predicted, "threshold_percent", threshold_percents
    )


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, positive_label: str, negative_label: str
) -> DataFrame:
    """Return ``actual``, ``predicted`` and ``rows`` for all four matrix cells, using the given class labels."""
    metrics_df = classification_metrics(
        df.withColumn("_all", lit(0)), actual, predicted, "_all", [0]
    )
    pos = sql_literal(positive_label)
    neg = sql_literal(negative_label)
    return metrics_df.selectExpr(
        f"stack(4, {neg}, {neg}, tn, {neg}, {pos}, fp, {pos}, {neg}, fn, {pos}, {pos}, tp) AS (actual, predicted, rows)"
    )
