"""Tests for audit and purchase amount jobs on a small synthetic dataset with hand-computed expected values."""

import json
import math
from datetime import date, datetime

import pytest

from cardloom.catalog import all_jobs
from tests.awkward_data import write_tables

NOON = datetime(2017, 5, 1, 12)


def make_purchase(txn_id, card_id, merchant_id, amount, **extra_fields):
    fields = {
        "txn_id": txn_id,
        "card_id": card_id,
        "merchant_id": merchant_id,
        "purchase_amount": amount,
    }
    return {**fields, "purchase_date": NOON, **extra_fields}


def merchant(row_id, merchant_id, sales, **extra_fields):
    return {
        "row_id": row_id,
        "merchant_id": merchant_id,
        "avg_sales_lag3": sales,
        **extra_fields,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        train_cards=[
            {
                "card_id": "a",
                "first_active_month": date(2017, 1, 1),
                "feature_1": 10,
                "target": -33.0,
            },
            {
                "card_id": "b",
                "first_active_month": date(2017, 1, 1),
                "feature_1": 10,
                "target": 1.0,
            },
            {
                "card_id": "c",
                "first_active_month": date(2017, 1, 1),
                "feature_1": 2,
                "target": -30.0,
            },
        ],
        test_cards=[
            {"card_id": "c", "first_active_month": date(2017, 1, 1), "feature_1": 2},
            {"card_id": "t", "feature_1": 7},
        ],
        historical_transactions=[
            *(
                make_purchase(txn_id, "a", "m1", -0.5, category_1="Y", subsector_id=4)
                for txn_id in range(1, 12)
            ),
            make_purchase(20, "t", "m1", 2.0, subsector_id=5),
            make_purchase(21, "t", "m2", 2.0, category_1="N"),
            make_purchase(22, "b", "gone", 0.0),
            make_purchase(23, "b", "M1", -0.0),
            make_purchase(24, "x", None, math.nan),
            make_purchase(25, "x", None, None),
            make_purchase(26, "x", None, math.inf),
        ],
        new_merchant_transactions=[
            make_purchase(1, "a", "m1", -0.5, category_1="Y", subsector_id=4)
        ],
        merchants=[
            merchant(7, "m1", 1.0, category_1="N", subsector_id=5),
            merchant(3, "m1", 1.0, category_1="Y", subsector_id=4),
            merchant(4, "m2", 3.0, category_1="N"),
            merchant(5, "gone", None),
            merchant(6, "gone", math.nan),
        ],
    )


@pytest.fixture
def rows(spark, data_dir, no_coalescing):
    def run_job(job_name, *columns, where="TRUE", **options):
        result_df = (
            all_jobs()[job_name](spark, data_dir, **options)
            .filter(where)
            .select(*columns or "*")
        )
        return sorted(map(tuple, result_df.collect()))

    return run_job


def test_merchant_conflicts(rows):
    assert rows("merchant_conflicts") == [
        ("gone", 2, 1, ""),
        ("m1", 2, 2, "category_1,subsector_id"),
    ]


def test_merchant_match_coverage(rows):
    assert rows("merchant_match_coverage") == [
        ("historical", "dropped", 1, 1, 1, 1 / 18),
        ("historical", "matched", 13, 2, 2, 13 / 18),
        ("historical", "no_id", 3, 1, 0, 3 / 18),
        ("historical", "unknown", 1, 1, 1, 1 / 18),
        ("new", "matched", 1, 1, 1, 1.0),
    ]


def test_merchant_attribute_agreement(rows):
    assert rows("merchant_attribute_agreement") == [
        ("historical", "category_1", 1, 11, 1, 1 / 12),
        ("historical", "merchant_category_id", 0, 0, 13, None),
        ("historical", "subsector_id", 11, 1, 1, 11 / 12),
        ("new", "category_1", 0, 1, 0, 0.0),
        ("new", "merchant_category_id", 0, 0, 1, None),
        ("new", "subsector_id", 1, 0, 0, 1.0),
    ]


def test_merchant_duplicate_audit(rows, tmp_path):
    assert rows(
        "merchant_duplicate_audit", "row_id", "first_row_id", output=str(tmp_path)
    ) == [(6, 5), (7, 3)]
    assert json.loads((tmp_path / "merchant_totals.json").read_text()) == {
        "records": 5,
        "merchant_ids": 3,
    }


def test_repeated_transactions(rows):
    duplicates = [("historical", txn_id, 1, "a", NOON) for txn_id in range(2, 12)]
    assert rows("repeated_transactions") == [
        *duplicates,
        ("historical", 25, 24, "x", NOON),
    ]


def test_card_coverage(rows):
    assert rows("card_coverage") == [
        ("both", False, False, 1, 0, 0),
        ("test", True, False, 1, 2, 0),
        ("train", True, False, 1, 2, 0),
        ("train", True, True, 1, 11, 1),
        ("unlisted", True, False, 1, 3, 0),
    ]


def test_table_profile(rows):
    assert rows("table_profile") == [
        ("historical_transactions", 18, 15, 4, 4),
        ("merchants", 5, 23, None, 3),
        ("new_merchant_transactions", 1, 15, 1, 1),
        ("test_cards", 2, 5, 2, None),
        ("train_cards", 3, 6, 3, None),
    ]


def test_column_profile(rows):
    predicate = "table_name = 'historical_transactions' AND column_name IN ('purchase_amount', 'merchant_id', 'city_id')"
    assert [row[1:] for row in rows("column_profile", where=predicate)] == [
        ("city_id", 18, 0, 0, None, None),
        ("merchant_id", 3, 0, 4, None, None),
        ("purchase_amount", 2, 1, 4, -0.5, 2.0),
    ]


def test_category_domains(rows):
    predicate = "column_name = 'feature_1' OR (column_name = 'merchant_id' AND table_name = 'historical_transactions')"
    assert rows(
        "category_domains",
        "column_name",
        "position",
        "value",
        "row_count",
        where=predicate,
    ) == [
        ("feature_1", 1, "2", 1),
        ("feature_1", 2, "10", 2),
        ("merchant_id", 1, "M1", 1),
        ("merchant_id", 2, "gone", 1),
        ("merchant_id", 3, "m1", 12),
        ("merchant_id", 4, "m2", 1),
    ]


def test_frequent_amount_funnel(rows):
    assert rows("frequent_amount_funnel") == [
        ("missing", 2, 0, 0, 0),
        ("negative", 11, 1, 11, 1),
        ("positive", 3, 2, 0, 0),
        ("zero", 2, 1, 0, 0),
    ]


def test_amount_frequency_encode(rows):
    counts = [
        count for _, count in rows("amount_frequency_encode", "txn_id", "counts_dv")
    ]
    assert counts == [11] * 11 + [2, 2, 2, 2, None, None, 1]


def test_recurring_purchases_and_frequency_filter_report(rows, tmp_path):
    assert rows("recurring_purchases", "txn_id", "side") == [
        (txn_id, "negative") for txn_id in range(1, 12)
    ]
    assert rows(
        "purchase_amount_histograms", "lower_edge", "upper_edge", output=str(tmp_path)
    ) == [(-1.0, 0.0)]
    assert json.loads((tmp_path / "frequency_filter.json").read_text()) == {
        "negative": {"before": 11, "after": 11},
        "positive": {"before": 3, "after": 0},
    }


def test_train_test_feature_gaps(rows):
    predicate = (
        "feature IN ('feature_1', 'first_active_monthYear', 'purchase_amount_mean')"
    )
    assert rows("train_test_feature_gaps", where=predicate) == [
        ("feature_1", 0, 0, False, 1),
        ("first_active_monthYear", 0, 1, True, 0),
        ("purchase_amount_mean", 1, 1, False, None),
    ]


def test_fill_test_feature_gaps(rows):
    date_part_columns = [
        f"first_active_month{part}" for part in ("Year", "Month", "Week")
    ]
    assert rows(
        "fill_test_feature_gaps",
        "card_id",
        *date_part_columns,
        "avg_sales_lag3_std",
        "numerical_1_std",
    ) == [
        ("c", 2017, 1, 52, math.sqrt(2), None),
        ("t", 2017, 12, 44, math.sqrt(2), None),
    ]


def test_outlier_rate_by_category(rows):
    assert rows("outlier_rate_by_category") == [
        ("category_1_top", "Y", 1, 1, 1.0, -33.0),
        ("feature_1", "10", 2, 1, 0.5, -16.0),
        ("feature_1", "2", 1, 0, 0.0, -30.0),
        ("subsector_id_top", "4", 1, 1, 1.0, -33.0),
    ]
