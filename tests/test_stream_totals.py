"""Tests for the state that the card feature stream persists between micro-batches."""

from cardloom.operators.rollup import FeatureSpec, add_features
from cardloom.sources.tables import read_table
from cardloom.streaming.cards import stream_card_features
from tests.comparison import assert_same_rows


def test_custom_feature_spec_matches_batch_without_state_store(
    spark, awkward_dir, tmp_path, as_if_large
):
    aggregations = {"month_lag": ["mean", "middle"], "city_id": ["nunique"]}
    spec = FeatureSpec(
        aggregations, tops=["category_3"], custom={"middle": "median({0})"}
    )
    transactions_df = read_table(spark, awkward_dir, "historical_transactions")
    expected_df = add_features(
        transactions_df.select("card_id").distinct(), transactions_df, "card_id", spec
    )
    assert_same_rows(
        stream_card_features(spark, awkward_dir, str(tmp_path), spec), expected_df
    )
    assert not list(tmp_path.glob("checkpoint/state/*"))
