"""Tests for the state the feature store persists alongside its features."""

import pyarrow.parquet as pq
import pytest

from cardloom.plans.features.refresh import FeatureStore, refresh_card_features
from cardloom.sources.filesystem import Folder
from cardloom.sources.tables import read_table


def test_merge_writes_one_counter_row_per_purchase_regardless_of_column_count(
    spark, awkward_dir, tmp_path
):
    purchases = read_table(spark, awkward_dir, "historical_transactions")
    purchases = purchases.withColumn("card_id", purchases.txn_id.cast("string"))
    cards = read_table(spark, awkward_dir, "train_cards")
    FeatureStore(Folder(spark, str(tmp_path)), cards, purchases).merge(purchases, "all")
    state_row_count = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert state_row_count == 2 * purchases.count()


def test_refresh_rejects_legacy_state_layout(spark, awkward_dir, tmp_path):
    (tmp_path / "value_counts").mkdir()
    with pytest.raises(ValueError, match="earlier layout"):
        refresh_card_features(spark, awkward_dir, str(tmp_path))
