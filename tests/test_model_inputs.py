"""Tests for imputation, encoding, scaling and evaluation metrics."""

import math

import numpy as np
import pytest

from cardloom.models.inputs import InputEncoder
from cardloom.operators import encoding
from cardloom.operators.imputation import MedianImputer, column_means
from cardloom.operators.metrics import (
    classification_metrics,
    confusion_matrix,
    regression_metrics,
)
from cardloom.operators.reshape import create_local_frame
from cardloom.plans.model_inputs.columns import CATEGORICAL_INPUTS, CONTINUOUS_INPUTS
from cardloom.plans.model_inputs.preprocessing import model_matrix
from tests.comparison import run_reference_query, collect_by_key

SCHEMA = "id int, size bigint, colour string, never string, x double, whole double, void double"


@pytest.fixture
def train(spark):
    rows = [
        (1, 10, "é", None, 1.0, 5.0, None),
        (2, 2, "Z", None, 2.0, 5.0, math.nan),
        (3, -1, "", None, 3.0, 5.0, None),
        (4, 2, "a", None, 10.0, 5.0, None),
        (5, None, None, None, math.inf, 5.0, None),
    ]
    return create_local_frame(spark, rows, SCHEMA)


def test_imputer_interpolates_medians_and_flags_only_columns_with_missing_values(train):
    imputer = MedianImputer.fit(train, ["x", "whole", "void"])
    assert (imputer.medians, imputer.flagged) == (
        {"x": 2.5, "whole": 5.0, "void": 0.0},
        ["x", "void"],
    )
    assert imputer.apply(train).where("x_na").select("id", "x").collect() == [(5, 2.5)]


def test_weighted_means_ignore_missing_values(train):
    assert column_means(train, ["x", "void"], weight="id - 1") == {
        "x": pytest.approx(38 / 6),
        "void": 0.0,
    }


@pytest.mark.parametrize("listed_values", [0, 3, 10_000])
def test_reloaded_encoder_transforms_unseen_rows(
    spark, train, tmp_path, monkeypatch, listed_values
):
    monkeypatch.setattr(encoding, "MAX_LISTED_VALUES", listed_values)
    InputEncoder.fit(
        train, "id", ["size", "colour", "never"], ["x", "whole", "void"]
    ).save(spark, str(tmp_path))
    encoder = InputEncoder.load(spark, str(tmp_path))
    assert encoder.category_sizes == [3, 4, 0]

    unseen = create_local_frame(
        spark,
        [(6, 10, "a", "new", None, None, None), (7, 3, None, None, 3.7, 5.0, 0.0)],
        SCHEMA,
    )
    std = np.std([1, 2, 3, 10, 2.5], ddof=1)
    assert {
        key: row.inputs
        for key, row in collect_by_key(encoder.pack(unseen), "id").items()
    } == {
        6: pytest.approx([3, 3, 0, (2.5 - 3.7) / std, 0, 0, 1, 1], abs=1e-6),
        7: pytest.approx([0, 0, 0, 0, 0, 0, 0, 0], abs=1e-6),
    }


def test_model_matrix_matches_pandas(spark, awkward_dir):
    assert (len(CATEGORICAL_INPUTS), len(CONTINUOUS_INPUTS)) == (42, 221)
    matrix = model_matrix(spark, awkward_dir).toArrow().to_pandas()
    matrix = matrix.set_index([matrix.split.replace("validation", "train"), "card_id"])
    features = (
        run_reference_query("process_data", awkward_dir)
        .to_pandas()
        .set_index(["dataset", "card_id"])
    )
    assert sorted(matrix.index) == sorted(features.index)
    features, train_mask = (
        features.loc[matrix.index],
        (matrix.split == "train").to_numpy(),
    )

    for name in CATEGORICAL_INPUTS:
        codes = {
            value: code
            for code, value in enumerate(
                sorted(set(features[name][train_mask].dropna())), start=1
            )
        }
        assert matrix[name].tolist() == [
            codes.get(value, 0) for value in features[name]
        ]
    for name in CONTINUOUS_INPUTS:
        values = features[name].astype(float).where(np.isfinite)
        imputed = values.fillna(values[train_mask].median())
        scaled = (imputed - imputed[train_mask].mean()) / (
            imputed[train_mask].std() + 1e-7
        )
        np.testing.assert_allclose(matrix[name], scaled, atol=1e-6, err_msg=name)
        assert (f"{name}_na" in matrix) == values[train_mask].isna().any()
        assert (
            f"{name}_na" not in matrix
            or matrix[f"{name}_na"].tolist() == values.isna().tolist()
        )


def test_classification_metrics_match_hand_computed_values(spark):
    rows = [
        ("seen", 0.9, True),
        ("seen", 0.8, True),
        ("seen", 0.85, False),
        ("seen", 0.1, False),
        ("seen", 0.2, False),
    ]
    scores = create_local_frame(
        spark, rows, "part string, probability double, rare boolean"
    )
    metrics = classification_metrics(
        scores, "rare", "probability > 0.8D", "part", ["seen", "empty"]
    )
    assert sorted(metrics.collect()) == [
        ("empty", 0, 0, 0, 0, None, None, None),
        ("seen", 1, 1, 1, 2, 0.6, 0.5, 0.5),
    ]
    matrix = confusion_matrix(scores, "rare", "probability > 0.5", "yes", "no")
    assert sorted(matrix.collect()) == [
        ("no", "no", 2),
        ("no", "yes", 1),
        ("yes", "no", 0),
        ("yes", "yes", 2),
    ]


def test_regression_metrics_match_hand_computed_values(spark):
    df = create_local_frame(
        spark,
        [("seen", 1.0, 2.0), ("seen", 0.0, -7.0)],
        "part string, y double, guess double",
    )
    metrics = regression_metrics(df, "y", "guess", "part", ["seen", "empty"])
    assert sorted(metrics.collect()) == [
        ("empty", 0, None, None, None),
        ("seen", 2, 5.0, -7.0, 2.0),
    ]
