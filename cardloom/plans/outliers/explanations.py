"""Outlier explanations from interpretable models fitted on all train cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardloom.catalog import job
from cardloom.functions.numbers import filled_array
from cardloom.models.classifiers import DecisionTree, fit_logistic_to_convergence
from cardloom.models.inputs import TrainingSet
from cardloom.operators.imputation import (
    column_means,
    fill_missing,
    scaled_array,
    summarise_columns,
)
from cardloom.operators.reshape import create_local_frame
from cardloom.operators.sampling import add_balanced_weights
from cardloom.plans.features.cards import raw_card_features
from cardloom.plans.model_inputs.labels import IS_EXTREME, NORMAL, OUTLIER
from cardloom.plans.model_inputs.preprocessing import get_numeric_input_columns
from cardloom.plans.outliers.study import TREE_DEPTH
from cardloom.sources.scratch import store


@job
def outlier_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node of the outlier decision tree, with its split rule and card count per class.

    The root is node 1. Node k sends cards whose ``feature`` is at most ``threshold`` to 2k, others to 2k + 1.
    """
    cards, means = _load_cards_and_means(spark, data_dir)
    training_set = TrainingSet.of(
        cards.withColumn("inputs", expr(filled_array(means))), ["card_id"], IS_EXTREME
    )
    tree = DecisionTree.fit(training_set, TREE_DEPTH)
    input_columns = list(means)
    split_nodes = [
        (node, node.bit_length() - 1, input_columns[index], threshold)
        for node, (index, threshold) in tree.splits.items()
    ]
    leaf_nodes = [(node, node.bit_length() - 1, None, None) for node in tree.shares]
    nodes = create_local_frame(
        spark,
        split_nodes + leaf_nodes,
        "node_id int, depth int, feature string, threshold double",
    )

    ancestors_expr = f"explode(transform(sequence(0, {TREE_DEPTH}), up -> shiftright(leaf, up))) AS node_id"
    class_counts = (
        tree.add_leaf(training_set.rows)
        .groupBy("leaf")
        .agg(
            expr("count_if(label = 0) AS normal"),
            expr("count_if(label = 1) AS outliers"),
        )
        .selectExpr(ancestors_expr, "normal", "outliers")
        .groupBy("node_id")
        .agg(
            F.sum("normal").alias("normal_cards"),
            F.sum("outliers").alias("outlier_cards"),
        )
    )
    majority_class_expr = (
        f"IF(outlier_cards > normal_cards, '{OUTLIER}', '{NORMAL}') AS prediction"
    )
    nodes_with_counts = nodes.join(class_counts, "node_id", "left").fillna(
        0, ["normal_cards", "outlier_cards"]
    )
    return nodes_with_counts.selectExpr("*", majority_class_expr)


@job
def outlier_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-balanced logistic outlier model fitted on standardized raw features.

    The result is empty unless both classes are present.
    """
    cards, means = _load_cards_and_means(spark, data_dir)
    column_stats = summarise_columns(fill_missing(cards, means), list(means))
    scaled = cards.withColumn(
        "inputs", expr(scaled_array(filled_array(means), column_stats.values()))
    )
    training_set = TrainingSet.of(
        add_balanced_weights(scaled, expr(IS_EXTREME)),
        ["card_id"],
        IS_EXTREME,
        "weight",
    )
    terms = []
    if training_set.vary:
        # The weights sum to the card count, so this minimises the total loss plus half the squared L2 norm.
        model = fit_logistic_to_convergence(
            training_set, penalty=1 / training_set.labels.count
        )
        terms = [
            (name, column_stats[name].mean, column_stats[name].std, coef)
            for name, coef in zip(column_stats, model.coefficients)
        ]
        terms.append(("intercept", None, None, model.intercept))
    return create_local_frame(
        spark, terms, "term string, mean double, std double, coefficient double"
    )


def _load_cards_and_means(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    features = raw_card_features(spark, data_dir)
    input_columns = get_numeric_input_columns(features)
    cards = store(features.select("card_id", "target", *input_columns))
    return cards, column_means(cards, input_columns)
