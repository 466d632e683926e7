"""Tests that building model inputs avoids unnecessary per-cell and per-purchase work."""

import numpy as np
import pyarrow as pa
import pytest

from cardloom.functions import calendar
from cardloom.operators import imputation
from cardloom.operators.parcels import PackedRows
from cardloom.operators.quantiles import Summary
from cardloom.plans.features.cards import summarise_raw_sources
from cardloom.sources.tables import read_table
from tests.comparison import assert_same_rows


def test_summarises_only_requested_cards_without_shuffling_calendar_parts(
    spark, awkward_dir, monkeypatch
):
    shuffled_cols, by_key = set(), PackedRows.by_key
    monkeypatch.setattr(
        PackedRows,
        "by_key",
        lambda df, *args: shuffled_cols.update(df.columns) or by_key(df, *args),
    )
    cards = read_table(spark, awkward_dir, "historical_transactions").select("card_id")
    single_card_df, unknown_card_df, all_cards_df = (
        summarise_raw_sources(spark, awkward_dir, requested_cards)["historical"]
        for requested_cards in (
            cards.filter("card_id = 'c0'"),
            cards.filter("card_id = 'unknown'"),
            None,
        )
    )
    assert (single_card_df.count(), unknown_card_df.count()) == (1, 0)
    assert_same_rows(single_card_df, all_cards_df.filter("card_id = 'c0'"))
    assert "purchase_Elapsed" in shuffled_cols and "purchase_Week" not in shuffled_cols


def test_calendar_parts_from_epoch_match_spark_sql(spark):
    template = "timestampadd(HOUR, 7 * int(id), TIMESTAMP_NTZ'{}-12-20 23:59:59.5')"
    timestamp_exprs = ", ".join(
        template.format(year)
        for year in ("0001", "1581", "1899", "1967", "2015", "9990")
    )
    df = spark.range(8_000).selectExpr(
        f"explode(array({timestamp_exprs}, NULL)) AS time"
    )
    expected = df.selectExpr(*calendar.calendar_parts("time", "")).toArrow()
    parts = [part for part in calendar.ALL_PARTS if part != "Elapsed"]
    actual = calendar.calendar_parts_from_epoch(
        expected["Elapsed"].combine_chunks(), parts
    )
    assert actual == [expected[part].combine_chunks() for part in parts]


def test_summarises_columns_without_unpivoting(spark, monkeypatch, configure):
    monkeypatch.setattr(imputation, "melt_numbers", None)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = np.random.default_rng(0)
    columns = {
        "far.from zero": 1e9 + np.sort(rng.normal(size=1_000)),
        "gaps": np.append([np.nan, np.inf, -np.inf] * 200, rng.normal(size=400)),
    }
    edge_cases = {
        "same": np.full(1_000, 0.1),
        "one": [None] * 999 + [7],
        "none": np.full(1_000, np.nan),
    }
    df = spark.createDataFrame(pa.table(columns | edge_cases))
    stats = imputation.summarise_columns(df, df.columns)
    for name, x in columns.items():
        x = x[np.isfinite(x)]
        mean = pytest.approx(x.mean(), rel=1e-12)
        std = pytest.approx(x.std(ddof=1))
        assert stats[name] == Summary(len(x), mean, std, x.min(), x.max())
    assert [stats[c] for c in edge_cases] == [
        Summary(1_000, 0.1, 0, 0.1, 0.1),
        Summary(1, 7, None, 7, 7),
        Summary(),
    ]
