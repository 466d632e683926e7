"""Tests that packed, key-bucketed operators match the equivalent Spark SQL plans."""

import math
import random

import pytest

from cardloom.models.inputs import TrainingSet
from cardloom.operators import parcels
from cardloom.operators.gaps import GapSpec
from cardloom.operators.reshape import create_local_frame
from cardloom.operators.rollup import FeatureSpec, summarise
from cardloom.operators.skew import (
    HeavyKeys,
    PackedLookup,
    find_heavy_keys,
    lookup_join,
)
from cardloom.plans.features.cards import card_features
from tests.comparison import assert_same_rows, run_reference_query, get_physical_plan

NO_HEAVY_KEYS = HeavyKeys(("card",))


@pytest.fixture
def events(spark, monkeypatch):
    monkeypatch.setattr(parcels, "CELLS_PER_BUCKET", 500)
    choice = random.Random(0).choice
    cards = [None, "", *"abcdefghijklmnopqrstuvwxyz"]
    shops = [None, "", "M", "m", "é", "z"]
    amounts = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        *(cents / 100 for cents in range(-50, 50)),
    ]
    rows = [
        (
            i,
            choice(cards),
            choice(shops),
            choice([None, *range(9)]),
            choice(amounts),
            None,
        )
        for i in range(300)
    ]
    rows.append((300, "empty", None, None, None, None))
    return create_local_frame(
        spark,
        rows,
        "id bigint, card string, shop string, time bigint, amount double, unset int",
    )


def test_packed_aggregation_matches_sql(events):
    numeric_stats = ["sum", "mean", "min", "max", "std"]
    spec = FeatureSpec(
        {
            "amount": numeric_stats,
            "time": numeric_stats,
            "unset": [*numeric_stats, "nunique"],
            "shop": ["count", "nunique"],
        },
        shares={"shop": ["m", "", "unseen"], "time": [0, 99], "unset": [1]},
        tops=["shop", "time", "unset"],
    )
    packed_df = summarise(events, "card", spec, NO_HEAVY_KEYS, packed=True)
    assert "Aggregate" not in get_physical_plan(packed_df)
    assert_same_rows(packed_df, summarise(events, "card", spec, NO_HEAVY_KEYS))


def test_custom_statistics_fall_back_to_sql(events):
    spec = FeatureSpec(
        {"time": ["range", "nunique"]}, custom={"range": "max({0}) - min({0})"}
    )
    assert_same_rows(
        *(
            summarise(events, "card", spec, NO_HEAVY_KEYS, packed=packed)
            for packed in (True, False)
        )
    )


@pytest.mark.parametrize("kept", ["TRUE", "id = 0", "id < 0"])
def test_packed_gaps_match_sql(events, kept):
    spec = GapSpec({"overall": ["card"], "at_shop": ["card", "shop"]}, "time", "id")
    assert_same_rows(
        *(
            spec.add(events.filter(kept), NO_HEAVY_KEYS, packed)
            for packed in (True, False)
        )
    )


@pytest.mark.parametrize("known", [[], [("", 1), ("m", 2), ("é", None), (None, 4)]])
def test_packed_lookup_matches_salted_join(spark, events, as_if_large, known):
    shops = create_local_frame(spark, known, "shop string, size int")
    heavy_keys = find_heavy_keys(events, ["shop"])
    assert heavy_keys.hashes
    assert_same_rows(
        PackedLookup(events, shops, heavy_keys, "id", 5).rows(),
        lookup_join(events, shops, heavy_keys, "id"),
    )


def test_packed_card_features_with_skewed_cards_and_many_merchants(
    spark, awkward_dir, as_if_large
):
    assert_same_rows(
        card_features(spark, awkward_dir, packed=True),
        run_reference_query("card_features", awkward_dir),
    )


def test_skipping_repartition_gives_same_segments_and_vectors(spark):
    df = spark.range(300).selectExpr("id", "array(float(id)) AS inputs")

    def collect_with_partition_ids(deal):
        training_set = TrainingSet.of(df, ["id"], "id", deal=deal)
        output_dfs = [training_set.vectors, *training_set.segments(2, 100)]
        return [
            output_df.selectExpr("spark_partition_id()", "*").collect()
            for output_df in output_dfs
        ]

    assert collect_with_partition_ids(deal=False) == collect_with_partition_ids(
        deal=True
    )
