"""Tests for failure recovery, idempotency and incremental updates in batch jobs."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, when, xxhash64

from cardloom.plans.features.recipes import WIDE_RECIPES
from cardloom.plans.features.refresh import FeatureStore, refresh_card_features
from cardloom.plans.features.stages import PreparationPipeline, process_data
from cardloom.sources.filesystem import Folder
from cardloom.sources.tables import read_table, table_locations
from tests.awkward_data import build_arrow_table, make_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, run_reference_query


def inject_failure(df, column):
    """Return ``df`` with a filter that raises an error partway through evaluation."""
    return df.filter(
        when(xxhash64(column) % 5 == 0, raise_error("stopped")).otherwise(True)
    )


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def built(run):
    return {stage for stage, action in run.actions.items() if action == "built"}


class FailingPreparationPipeline(PreparationPipeline):
    def write(self, name, df, location):
        super().write(
            name,
            inject_failure(df, "txn_id") if name == "historical_enriched" else df,
            location,
        )


def test_preparation_rebuilds_only_missing_or_stale_stages(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "out")
    inputs = table_locations(data_dir)
    feature_stages = {"train_features", "test_features"}
    with pytest.raises(PySparkException, match="stopped"):
        FailingPreparationPipeline(spark, inputs, output_dir).run()
    restarted_run = PreparationPipeline(spark, inputs, output_dir).run()
    assert built(restarted_run) == {
        "historical_enriched",
        "historical_summary",
        "new_summary",
        *feature_stages,
    }

    mtimes_before = get_parquet_mtimes(output_dir)
    purchase_subset = build_arrow_table(
        "new_merchant_transactions", tables["new_merchant_transactions"][:100]
    )
    pq.write_table(purchase_subset, inputs["new_merchant_transactions"])
    new_input_run = PreparationPipeline(spark, inputs, output_dir).run()
    assert built(new_input_run) == {
        "new_clean",
        "new_enriched",
        "new_summary",
        *feature_stages,
    }
    assert ("new_enriched", "built", 100) in new_input_run.report().collect()
    assert mtimes_before.items() <= get_parquet_mtimes(output_dir).items()

    mtimes_before = get_parquet_mtimes(output_dir)
    assert_same_rows(
        process_data(spark, data_dir, output_dir),
        run_reference_query("process_data", data_dir),
    )
    assert get_parquet_mtimes(output_dir) == mtimes_before

    specs = WIDE_RECIPES | {
        "new": replace(WIDE_RECIPES["new"], shares={"purchase_Year": [2019]})
    }
    new_spec_run = PreparationPipeline(spark, inputs, output_dir).run(specs)
    assert built(new_spec_run) == {"new_summary", *feature_stages}
    assert "merch_purchase_Year_2019_ratio" in new_spec_run.features().columns


def test_merge_writes_only_affected_cards_and_is_safe_to_retry(
    spark, awkward_dir, tmp_path
):
    cards = read_table(spark, awkward_dir, "train_cards")
    folder = Folder(spark, str(tmp_path))
    purchases = read_table(spark, awkward_dir, "historical_transactions")
    initial_batch = purchases.filter("txn_id >= 200")
    late_batch = purchases.filter("txn_id < 200")
    store = FeatureStore(folder, cards, purchases)
    store.merge(initial_batch, "initial")
    store.add_missing_cards()
    with pytest.raises(PySparkException, match="stopped"):
        FeatureStore(folder, inject_failure(cards, "card_id"), purchases).merge(
            late_batch, "late"
        )
    assert store.features.read().filter("delivery = 'late'").count() == 0

    for batch_id in ("late", "late", "late-again"):
        store.merge(late_batch, batch_id)
    assert_same_rows(
        store.features.read().drop("delivery"),
        run_reference_query("raw_card_features", awkward_dir),
    )
    affected_count = cards.join(late_batch, "card_id", "left_semi").count()
    assert 0 < affected_count < cards.count()
    assert (
        store.features.read_all_versions().count() == cards.count() + 2 * affected_count
    )


def test_incremental_refresh_needs_only_new_batch_and_adds_new_cards(spark, tmp_path):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    purchases = sorted(tables["historical_transactions"], key=lambda row: row["txn_id"])
    initial_tables = tables | {
        "historical_transactions": purchases[:1_400],
        "train_cards": tables["train_cards"][20:],
    }
    refresh_card_features(
        spark, write_tables(tmp_path / "a", **initial_tables), output_dir
    )

    incremental_dir = write_tables(
        tmp_path / "b", **tables | {"historical_transactions": purchases[1_400:]}
    )
    features = refresh_card_features(spark, incremental_dir, output_dir)
    full_data_dir = write_tables(tmp_path / "c", **tables)
    assert_same_rows(
        features.drop("refreshed"),
        run_reference_query("raw_card_features", full_data_dir),
    )
    affected_card_ids = {purchase["card_id"] for purchase in purchases[1_400:]}
    assert all(
        card.refreshed == (card.card_id in affected_card_ids)
        for card in features.collect()
    )
    mtimes_before = get_parquet_mtimes(output_dir)
    refresh_card_features(spark, full_data_dir, output_dir)
    assert get_parquet_mtimes(output_dir) == mtimes_before
