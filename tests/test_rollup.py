"""Tests for per-key feature aggregation from a FeatureSpec."""

import math

import pytest

from cardloom.operators import shares
from cardloom.operators.reshape import create_local_frame
from cardloom.operators.rollup import (
    FeatureSpec,
    add_features,
    join_summaries,
    summarise,
)
from cardloom.operators.skew import HeavyKeys
from cardloom.plans.features.cards import card_category_shares
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    collect_by_key,
)

RECIPE = FeatureSpec(
    statistics={"amount": ["sum", "mean", "max", "std", "count"], "shop": ["nunique"]},
    shares={"kind": ["A", "B", "C"]},
    tops=["kind", "amount"],
)


@pytest.fixture
def cards(spark):
    return create_local_frame(
        spark,
        [("busy",), ("single",), ("idle",), ("endless",), ("undefined",)],
        "card string",
    )


@pytest.fixture
def events(spark):
    rows = [
        ("busy", "m1", 1.0, "B"),
        ("busy", None, 2.0, "A"),
        ("busy", "m1", 3.0, None),
        ("busy", "", 6.0, None),
        ("busy", None, math.nan, None),
        ("busy", None, math.nan, None),
        ("single", "m2", -1.0, None),
        ("endless", None, math.inf, "a"),
        ("endless", None, 1.0, "C"),
        ("undefined", None, math.inf, None),
        ("undefined", None, -math.inf, None),
        ("unlisted", "m2", 5.0, "C"),
    ]
    return create_local_frame(
        spark, rows, "card string, shop string, amount double, kind string"
    )


@pytest.mark.parametrize("all_heavy", [False, True])
def test_features_match_hand_computed_values(cards, events, all_heavy):
    summary = summarise(
        events, "card", RECIPE, HeavyKeys(("card",), overflowed=all_heavy)
    )
    features = collect_by_key(
        join_summaries(cards, "card", [(summary, RECIPE)]), "card"
    )
    assert {card: row[1:] for card, row in features.items()} == {
        "busy": (
            12.0,
            3.0,
            6.0,
            pytest.approx(2.160247),
            4,
            2,
            0.5,
            0.5,
            0.0,
            "A",
            1.0,
        ),
        "single": (-1.0, -1.0, -1.0, None, 1, 1, None, None, None, None, -1.0),
        "idle": (0.0, None, None, None, 0, 0, None, None, None, None, None),
        "endless": (math.inf, math.inf, math.inf, None, 2, 0, 0.0, 0.0, 0.5, "C", 1.0),
        "undefined": (
            None,
            None,
            math.inf,
            None,
            2,
            0,
            None,
            None,
            None,
            None,
            -math.inf,
        ),
    }


def test_supports_custom_prefix_and_statistics(cards, events):
    spec = FeatureSpec(
        {"amount": ["min", "range"]},
        prefix="new_",
        custom={"range": "max({0}) - min({0})"},
    )
    row = collect_by_key(add_features(cards, events, "card", spec), "card")["busy"]
    assert row.asDict() == {
        "card": "busy",
        "new_amount_min": 1.0,
        "new_amount_range": 5.0,
    }


def test_rejects_invalid_feature_specs():
    with pytest.raises(ValueError, match="unknown statistic 'median'"):
        FeatureSpec({"amount": ["median"]})
    with pytest.raises(ValueError, match="kind_y_ratio"):
        FeatureSpec(shares={"kind": ["Y", "y"]})


def test_high_cardinality_shares_match_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(shares, "MAX_LISTED_VALUES", 3)
    assert_same_rows(
        card_category_shares(spark, awkward_dir),
        run_reference_query("card_category_shares", awkward_dir),
    )


def test_non_skewed_std_avoids_stddev_aggregate_and_is_zero_for_constants(spark):
    amounts = {
        "equal": [0.1] * 7,
        "far": [1e9, 1e9 + 1, 1e9 + 2, None],
        "one": [3.0],
        "none": [None, math.nan],
    }
    events = create_local_frame(
        spark,
        [(card, x) for card in amounts for x in amounts[card]],
        "card string, amount double",
    )
    spec = FeatureSpec({"amount": ["sum", "mean", "min", "max", "std", "nunique"]})
    non_skewed, skewed = (
        summarise(events, "card", spec, HeavyKeys(("card",), overflowed=flag))
        for flag in (False, True)
    )
    assert "stddev" not in get_physical_plan(non_skewed)
    cards = events.select("card").distinct()
    assert_same_rows(
        *(
            join_summaries(cards, "card", [(summary, spec)])
            for summary in (non_skewed, skewed)
        )
    )
    assert dict(non_skewed.select("card", "amount_std").collect()) == {
        "equal": 0,
        "far": 1,
        "one": None,
        "none": None,
    }
