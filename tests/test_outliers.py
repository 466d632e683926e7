"""Tests for outlier models: validation performance, plus tree rules and coefficients checked against NumPy."""

import math

import numpy as np
import pytest

from cardloom.plans.outliers.explanations import (
    outlier_logistic_coefficients,
    outlier_tree_nodes,
)
from cardloom.plans.outliers.study import outlier_model_comparison
from cardloom.sources.outputs import Output
from tests.awkward_data import make_edge_case_tables, write_tables
from tests.comparison import compute_roc_auc, run_reference_query, collect_by_key


@pytest.fixture(scope="module")
def study(spark, large_dir, tmp_path_factory):
    output = Output(spark, str(tmp_path_factory.mktemp("study")))
    outlier_model_comparison(spark, large_dir, output.location)
    return output


def read_experiment_table(output, name):
    return output.spark.read.parquet(output.path(name)).toArrow().to_pandas()


def load_imputed_inputs(data_dir):
    """Return the mean-imputed inputs and the outlier mask, both sorted by card ID."""
    inputs = (
        run_reference_query("impute_feature_means", data_dir)
        .to_pandas()
        .set_index("card_id")
        .sort_index()
    )
    labels = (
        run_reference_query("label_outliers", data_dir)
        .sort_by("card_id")["outlier"]
        .to_numpy()
    )
    return inputs, labels == "Outlier"


def test_tree_scores_equal_leaf_outlier_rates(study):
    cards = read_experiment_table(study, "tree_scores").assign(
        outlier=lambda df: df.label == "Outlier"
    )
    outlier_rates = cards[cards.split == "train"].groupby("score").outlier.mean()
    assert 2 < len(outlier_rates) <= 512
    np.testing.assert_allclose(outlier_rates, outlier_rates.index, atol=1e-12)
    validation_means = (
        cards[cards.split == "validation"].groupby("outlier").score.mean()
    )
    assert validation_means[True] >= 3 * validation_means[False]


@pytest.mark.parametrize(("model", "cut"), [("svm", 0), ("logistic", 0.5)])
def test_linear_models_detect_most_validation_outliers(study, model, cut):
    cards = read_experiment_table(study, f"{model}_scores").query(
        "split == 'validation'"
    )
    assert compute_roc_auc(cards.label == "Outlier", cards.score) >= 0.8
    assert (cards.prediction == "Outlier").equals(cards.score > cut)
    assert (cards[cards.label == "Outlier"].prediction == "Outlier").mean() >= 0.6
    assert study.read_json(f"{model}_fit.json")["iterations"] > 15


def test_comparison_evaluates_all_models_on_same_split(study):
    metrics = read_experiment_table(study, "comparison").set_index(["split", "model"])
    train = metrics.loc["train"]
    validation = metrics.loc["validation"]
    assert len(metrics) == 6
    assert set(validation.cards) == {
        math.ceil((train.cards + validation.cards).tree / 5)
    }
    assert validation.eval("tp + fp + fn + tn == cards").all()
    assert validation.eval("tp + fn").nunique() == 1
    assert validation.eval("precision >= 2 * (tp + fn) / cards").all()

    resampled = train.loc["logistic"]
    assert resampled.tp + resampled.fn == resampled.fp + resampled.tn
    assert set(study.read_json("logistic_class_sizes.json").values()) == {
        resampled.tp + resampled.fn
    }
    assert len(read_experiment_table(study, "cohort_correlations")) == 35 * 35


@pytest.mark.parametrize(("target", "cell"), [(0.5, "tn"), (-33.0, "tp")])
def test_models_trained_on_single_class_always_predict_that_class(
    spark, tmp_path, target, cell
):
    tables = make_edge_case_tables()
    tables["train_cards"] = [
        card | {"target": target} for card in tables["train_cards"]
    ]
    rows = outlier_model_comparison(spark, write_tables(tmp_path, **tables)).collect()
    assert [row[cell] for row in rows] == [row.cards for row in rows]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_tree_split_rules_reproduce_node_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    nodes, (inputs, is_outlier) = collect_by_key(
        outlier_tree_nodes(spark, data_dir), "node_id"
    ), load_imputed_inputs(data_dir)

    def sum_leaf_impurity(node_id, depth, node_mask):
        node = nodes.pop(node_id)
        normal_count = (node_mask & ~is_outlier).sum()
        outlier_count = (node_mask & is_outlier).sum()
        assert (node.depth, node.normal_cards, node.outlier_cards) == (
            depth,
            normal_count,
            outlier_count,
        )
        assert depth <= 9 and node_mask.any()
        assert (node.prediction == "Outlier") == (outlier_count > normal_count)
        if node.feature is None:
            return normal_count * outlier_count / node_mask.sum()
        assert normal_count and outlier_count
        left_mask = inputs[node.feature].to_numpy() <= node.threshold
        children = enumerate([node_mask & left_mask, node_mask & ~left_mask])
        return sum(
            sum_leaf_impurity(2 * node_id + offset, depth + 1, mask)
            for offset, mask in children
        )

    assert (
        sum_leaf_impurity(1, 0, np.ones(len(is_outlier), bool))
        <= 0.9 * is_outlier.sum() * (~is_outlier).mean()
    )
    assert not nodes


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_logistic_loss_matches_newton_method_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    terms, (inputs, is_outlier) = collect_by_key(
        outlier_logistic_coefficients(spark, data_dir), "term"
    ), load_imputed_inputs(data_dir)
    np.testing.assert_allclose(
        [terms[name][1:3] for name in inputs], inputs.agg(["mean", "std"]).T, 1e-9, 1e-9
    )

    design = ((inputs - inputs.mean()) / (inputs.std() + 1e-7)).assign(intercept=1.0)
    x = design.to_numpy()
    penalised = design.columns != "intercept"
    weights = len(x) / (2 * np.where(is_outlier, is_outlier.sum(), (~is_outlier).sum()))

    def objective(beta):
        return (
            weights @ np.logaddexp(0, np.where(is_outlier, -1, 1) * (x @ beta))
            + (beta[penalised] ** 2).sum() / 2
        )

    newton_beta = np.zeros(x.shape[1])
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(x @ newton_beta / 2)
        hessian = (x.T * weights * probs * (1 - probs)) @ x + np.diag(penalised)
        newton_beta -= (
            np.linalg.solve(
                hessian,
                x.T @ (weights * (probs - is_outlier)) + penalised * newton_beta,
            )
            / 2
        )
    assert objective(
        np.array([terms[name].coefficient for name in design])
    ) <= 1.0005 * objective(newton_beta)
