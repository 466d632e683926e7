"""Tests for ratio columns generated from the category values found in the data."""

from collections import Counter
from datetime import datetime

import pytest

from cardloom.plans.features.discovery import discovered_share_features
from cardloom.plans.features.recipes import WIDE_RECIPES
from cardloom.sources.versioned import VersionDirectories
from tests.awkward_data import make_edge_case_tables, write_tables
from tests.comparison import run_reference_query


def test_computes_ratio_column_for_each_distinct_value(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["historical_transactions"].append(
        {"txn_id": -1, "card_id": "c0", "purchase_date": datetime(2019, 1, 5)}
    )
    data_dir = write_tables(tmp_path / "data", **tables)
    expected = {}
    cards = [
        (dataset, card["card_id"])
        for dataset in ("train", "test")
        for card in tables[f"{dataset}_cards"]
    ]
    purchases = run_reference_query("enrich_transactions", data_dir).to_pylist()
    for source, recipe in WIDE_RECIPES.items():
        for column in recipe.shares:
            source_rows = [
                row
                for row in purchases
                if row["source"] == source and row[column] is not None
            ]
            counts = Counter((row["card_id"], row[column]) for row in source_rows)
            totals = Counter(row["card_id"] for row in source_rows)
            for value in {row[column] for row in source_rows}:
                for dataset, card_id in cards:
                    ratio = (
                        counts[card_id, value] / totals[card_id]
                        if totals[card_id]
                        else None
                    )
                    expected[
                        dataset, card_id, f"{recipe.prefix}{column}_{value}_ratio"
                    ] = ratio

    ratio_rows = discovered_share_features(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert len(ratio_rows) == len(expected)
    assert {row[:3]: row.ratio for row in ratio_rows} == pytest.approx(expected)
    feature_paths = [
        VersionDirectories(spark, str(tmp_path / f"out/{dataset}_features")).latest()
        for dataset in ("train", "test")
    ]
    train_columns, test_columns = (
        set(spark.read.parquet(path).columns) for path in feature_paths
    )
    assert (
        train_columns ^ test_columns == {"target"}
        and "purchase_Year_2019_ratio" in train_columns
    )
