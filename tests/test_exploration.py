"""Tests for exploration output tables and for constant columns, whose merged moments are not exactly zero."""

import pytest

from cardloom.operators.correlation import target_correlations
from cardloom.operators.distributions import density_curves
from cardloom.operators.quantiles import summarise_features
from cardloom.operators.tasks import run_concurrently
from cardloom.plans.exploration.cards import explore_training_cards
from cardloom.plans.exploration.correlations import (
    wide_correlation_matrix,
    wide_target_correlations,
)
from tests.awkward_data import make_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, run_reference_query

pytestmark = pytest.mark.usefixtures("no_coalescing")

SIDE_TABLES = {
    "correlations": "feature_correlation_matrix",
    "value_counts": "card_feature_value_counts",
    "histograms": "card_feature_histograms",
    "density_curves": "card_feature_density_curves",
}


def test_constant_column_has_no_correlation_or_density_curve(spark):
    df = spark.range(196, numPartitions=4).selectExpr(
        "id", "'one' AS feature", "1D AS value", "1D AS one"
    )
    assert target_correlations(df, ["one"], "id").collect() == [("one", 196, None)]
    assert target_correlations(df, ["id"], "one").collect() == [("id", 196, None)]
    assert summarise_features(df)["one"].std == 0
    assert density_curves(df, summarise_features(df)).count() == 0


def test_exploration_handles_constant_target(spark, tmp_path):
    cards = [{"card_id": f"c{index}", "target": 1.0} for index in range(196)]
    data_dir = write_tables(
        tmp_path / "data", **make_edge_case_tables() | {"train_cards": cards}
    )
    assert {
        row.corr
        for row in explore_training_cards(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
    } == {None}
    assert (
        spark.read.parquet(str(tmp_path / "out/density_curves"))
        .filter("feature = 'target'")
        .count()
        == 0
    )


def test_exploration_writes_side_tables(spark, small_dir, tmp_path):
    explore_training_cards(spark, small_dir, str(tmp_path))
    for table, query_name in SIDE_TABLES.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / table)),
            run_reference_query(query_name, small_dir),
        )


def test_target_correlations_match_correlation_matrix(spark, large_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "8")
    correlations, pairs = run_concurrently(
        spark,
        [
            lambda: wide_target_correlations(spark, large_dir)
            .select("feature", "corr")
            .collect(),
            lambda: wide_correlation_matrix(spark, large_dir).collect(),
        ],
    )
    target_row = {
        pair[pair[0] == "target"]: pair.corr for pair in pairs if "target" in pair[:2]
    }
    assert dict(correlations) == pytest.approx({"target": 1.0} | target_row, abs=1e-9)
    assert target_row["merch_authorized_flag_Y_ratio"] is None
