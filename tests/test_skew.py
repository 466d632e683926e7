"""Tests for skew detection and salting. Results must not depend on which keys are classified as heavy."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cardloom.operators import skew
from cardloom.operators.gaps import GapSpec
from cardloom.operators.reshape import create_local_frame
from cardloom.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    find_heavy_keys_from_counts,
    lookup_join,
)
from tests.comparison import assert_same_rows, collect_by_key


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: one third key 7, one third null keys, and the rest uniformly distributed."""
    return spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    )


def test_only_frequent_keys_are_heavy(facts):
    heavy_keys = find_heavy_keys(facts, ["key"])
    assert {
        row.key
        for row in facts.filter(heavy_keys.condition).select("key").distinct().collect()
    } == {7, None}
    assert not heavy_keys.overflowed
    assert find_heavy_keys(facts, ["id"]).hashes == ()


def test_key_list_overflow_routes_all_rows_to_heavy_path(facts, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(skew, "MAX_LIGHT_ROWS", 15_000)
    routed_df = find_heavy_keys(facts, ["key"]).route(
        facts, light=lambda df: df.limit(0), heavy=lambda df: df
    )
    assert routed_df.count() == 90_000


def test_salt_count_scales_with_key_frequency_and_covers_all_keys_on_overflow(spark):
    counts_df = create_local_frame(
        spark, [(1, 600_000), (2, 150_000), (3, 50)], "key int, count bigint"
    )
    heavy_keys = find_heavy_keys_from_counts(counts_df, ["key"])
    assert dict(counts_df.selectExpr("key", heavy_keys.salt_count).collect()) == {
        1: 32,
        2: 8,
        3: 1,
    }
    assert dict(
        counts_df.selectExpr(
            "key", replace(heavy_keys, overflowed=True).salt_count
        ).collect()
    ) == {1: 32, 2: 8, 3: 8}


def test_lookup_join_balances_heavy_keys_across_partitions(spark, facts, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = lookup_join(facts, lookup_df, find_heavy_keys(facts, ["key"]), "id")
    assert_same_rows(joined_df, facts.join(lookup_df, "key", "left"))
    partition_sizes_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max("twice"))
    )
    assert max(row[1] for row in partition_sizes_df.collect()) < 0.4 * 90_000


def test_gaps_match_known_values(spark):
    rows = [
        (1, "c1", "m1", 0),
        (2, "c1", None, 60),
        (3, "c1", "m1", 60),
        (4, "c1", None, 200),
        (5, "c2", "m1", 10),
    ]
    events_df = create_local_frame(
        spark, rows, "id int, card string, shop string, time bigint"
    )
    gaps_df = GapSpec(
        {"overall": ["card"], "at_shop": ["card", "shop"]}, "time", "id"
    ).add(events_df, HeavyKeys(("card",)))
    assert [row[-2:] for row in sorted(gaps_df.collect())] == [
        (None, None),
        (60, None),
        (0, 60),
        (140, 140),
        (None, None),
    ]


@pytest.mark.parametrize("method", [GapSpec.add_by_window, GapSpec.add_by_day])
def test_gaps_match_python_reference(spark, method):
    rng = random.Random(1)
    timestamps = [
        day * 86_400 + second
        for day in (-400, -1, 0, 1, 9)
        for second in (-1, 0, 1, 500)
    ]
    rows = [
        (
            event_id,
            rng.choice(["a", "a", "a", "b", None]),
            rng.choice(["x", "", None]),
            rng.choice(timestamps),
        )
        for event_id in rng.sample(range(1_000), 150)
    ]
    expected, last_seen = {}, {}
    for event_id, card, shop, timestamp in sorted(
        rows, key=lambda row: (row[3], row[0])
    ):
        keys = [(card,), (card, shop)]
        expected[event_id] = tuple(
            timestamp - last_seen[key] if key in last_seen else None for key in keys
        )
        last_seen |= dict.fromkeys(keys, timestamp)

    events_df = create_local_frame(
        spark, rows, "id int, card string, shop string, time bigint"
    )
    gaps_df = method(
        GapSpec({"overall": ["card"], "at_shop": ["card", "shop"]}, "time", "id"),
        events_df,
    )
    assert {
        event_id: row[-2:] for event_id, row in collect_by_key(gaps_df, "id").items()
    } == expected
