"""Tests that share features for observed values use the same packed shuffle as those for predefined values."""

from cardloom.operators.reshape import create_local_frame
from cardloom.operators.rollup import FeatureSpec, summarise
from cardloom.plans.features.discovery import with_observed_shares
from tests.comparison import get_physical_plan


def test_packed_shares_are_case_and_whitespace_sensitive(spark):
    kinds = [" y"] + ["Y"] * 2 + ["Y "] * 3 + ["y"] * 4 + [None]
    events = create_local_frame(
        spark, [("c", kind) for kind in kinds], "card string, kind string"
    )
    spec = with_observed_shares(FeatureSpec(shares={"kind": []}, tops=["kind"]), events)
    summary = summarise(events, "card", spec, packed=True)
    assert "Aggregate" not in get_physical_plan(summary)
    assert summary.collect() == [("c", 0.1, 0.2, 0.3, 0.4, "y")]
