"""Tests that summaries are prefiltered so scoring a subset of cards does not shuffle the full table."""

import pytest

from cardloom.operators import skew
from cardloom.streaming import cards


@pytest.fixture
def summary(spark):
    return spark.range(20_000).selectExpr("string(id) AS card_id", "id * 2 AS total")


def test_prefilter_drops_unmatched_cards_before_shuffle(summary, as_if_large):
    incoming_df = summary.filter("total % 200 = 0").select("card_id")
    filtered_df = cards.prefilter_summaries(
        incoming_df.union(incoming_df), {"new": summary}
    )["new"]
    before, after = (
        df.selectExpr("*", "spark_partition_id()").collect()
        for df in (summary, filtered_df)
    )
    assert {row for row in before if row.total % 200 == 0} <= set(after) <= set(before)
    assert len(after) == len(set(after)) < 1.05 * incoming_df.count()


def test_saturated_filter_has_no_false_negatives(summary, monkeypatch):
    monkeypatch.setattr(skew, "_FILTER_WORDS", 16)
    incoming_df = summary.filter("total % 20 = 0")
    assert set(incoming_df.collect()) <= set(
        cards.prefilter_summaries(incoming_df, {"new": summary})["new"].collect()
    )
