"""Tests for train/validation splits, sampling, class balancing and row numbering."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from cardloom.operators import sampling
from cardloom.operators.numbering import number_rows, slice_rows
from cardloom.operators.reshape import create_local_frame
from cardloom.operators.sampling import (
    add_balanced_weights,
    add_balancing_draws,
    add_split,
    repeat_rows,
    sample_rows,
)
from cardloom.plans.model_inputs.labels import (
    bootstrap_balance,
    sample_cards,
    train_validation_split,
)
from cardloom.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_by_key


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("rows", [0, 1, 5, 6])
def test_validation_split_is_one_fifth_rounded_up(spark, rows):
    sizes = Counter(
        row.split for row in add_split(spark.range(rows), "id", seed=1).collect()
    )
    assert (sizes["validation"], sizes.total()) == (math.ceil(rows / 5), rows)


@pytest.mark.parametrize(
    ("rows", "chosen"), [(24, 0), (25, 0), (26, 1), (75, 2), (125, 2)]
)
def test_sample_sizes_round_half_to_even(spark, rows, chosen):
    assert sample_rows(spark.range(rows), "id", 1, Fraction(1, 50)).count() == chosen


def test_sample_depends_only_on_seed_and_keys(spark, monkeypatch):
    df, fraction = spark.range(30_000), Fraction(1, 3)
    baseline_ids = ids(sample_rows(df, "id", 1, fraction))
    assert len(baseline_ids) == 10_000
    assert baseline_ids != ids(sample_rows(df, "id", 2, fraction))
    monkeypatch.setattr(sampling, "MAX_BOUNDARY_ROWS", 1)
    assert baseline_ids == ids(
        sample_rows(
            df.repartition(3).sortWithinPartitions(desc("id")), "id", 1, fraction
        )
    )


def test_card_split_and_sample_are_unbiased(spark, large_dir):
    cards = read_table(spark, large_dir, "train_cards")
    split_df = train_validation_split(spark, large_dir)
    assert_same_rows(split_df.drop("split"), cards)
    sampled = collect_by_key(sample_cards(spark, large_dir), "card_id")
    rows = sorted(split_df.collect())
    assert len(sampled) == round(len(rows) / 50)
    for group in (
        rows[:7_000],
        [c for c in rows if c.target < -25],
        [c for c in rows if c.feature_1 == 2],
    ):
        size = len(group)
        assert (
            abs(sum(card.split == "validation" for card in group) - size / 5)
            <= 2 * math.sqrt(size) + 2
        )
        assert (
            abs(sum(card.card_id in sampled for card in group) - size / 50)
            <= 0.7 * math.sqrt(size) + 2
        )


def test_bootstrap_balances_classes_and_numbers_copies(spark, small_dir):
    cards = read_table(spark, small_dir, "train_cards").collect()
    normal_ids = sorted(card.card_id for card in cards if card.target >= -30)
    rows = bootstrap_balance(spark, small_dir).collect()
    assert sorted(
        (row.card_id, row.copy_no) for row in rows if row.label == "Normal"
    ) == [(c, 1) for c in normal_ids]

    outlier_copies = sorted(
        (row.card_id, row.copy_no) for row in rows if row.label == "Outlier"
    )
    draw_counts = Counter(card_id for card_id, _ in outlier_copies)
    assert len(outlier_copies) == len(normal_ids)
    assert outlier_copies == [
        (card_id, i + 1)
        for card_id in sorted(draw_counts)
        for i in range(draw_counts[card_id])
    ]
    mean_draws = len(normal_ids) / (len(cards) - len(normal_ids))
    assert len(set(draw_counts.values())) > 1
    assert all(
        abs(draw_counts[c.card_id] - mean_draws) <= 5 * math.sqrt(mean_draws)
        for c in cards
        if c.target < -30
    )


@pytest.mark.parametrize(("rare", "left"), [("FALSE", [0, 1, 2]), ("TRUE", [])])
def test_bootstrap_handles_single_class(spark, rare, left):
    df = spark.range(3).withColumn("rare", expr(rare))
    assert (
        ids(repeat_rows(add_balancing_draws(df, "id", col("rare"), 1), "draws")) == left
    )


def test_repeat_rows_handles_counts_above_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 4)
    repeat_counts = {"a": 0, "b": 4, "c": 5, "d": 40}
    repeated_df = repeat_rows(
        create_local_frame(spark, repeat_counts.items(), "id string, times bigint"),
        "times",
    )
    assert sorted(repeated_df.collect()) == [
        (key, i + 1) for key in repeat_counts for i in range(repeat_counts[key])
    ]


def test_balanced_weights(spark):
    weighted_df = add_balanced_weights(spark.range(10), col("id") < 2)
    assert [row.weight for row in weighted_df.collect()] == [2.5] * 2 + [0.625] * 8
    assert {
        row.weight
        for row in add_balanced_weights(spark.range(3), col("id") < 0).collect()
    } == {1.0}


def test_row_numbers_are_contiguous_across_partitions(spark, no_coalescing):
    df = (
        spark.range(1_000)
        .selectExpr("IF(id < 900, 'large', 'small') AS kind", "id")
        .repartition(3)
    )
    numbered = (
        number_rows(df, ["-id"], within=["kind"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.task for row in numbered if row.kind == "large"}) > 1
    assert {row.id: row.position for row in numbered} == {
        n: (900 if n < 900 else 1_000) - n for n in range(1_000)
    }


def test_slice_rows_selects_by_position_not_id(spark, no_coalescing):
    df = spark.range(0, 700, 7).repartition(3)
    sliced_df = slice_rows(
        df, "id", {"head": [0, 1], "tail": [-1, -101], "picked": [1, 50, 100]}
    )
    assert sorted(sliced_df.collect()) == [
        ("head", 0, 0),
        ("head", 1, 7),
        ("picked", 1, 7),
        ("picked", 50, 350),
        ("tail", 99, 693),
    ]
