"""Tests that no preparation stage sorts wide rows, since sorts spill when a partition exceeds task memory."""

import re

import pytest

from cardloom.plans.features.stages import PreparationPipeline
from cardloom.sources.tables import table_locations
from tests.comparison import assert_same_rows, run_reference_query, get_physical_plan


@pytest.mark.parametrize("broadcast", ["10mb", "-1"])
def test_stages_avoid_sorts_and_feature_tables_share_one_shuffle(
    spark, awkward_dir, configure, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast)
    plans = {}

    class PlanRecordingPipeline(PreparationPipeline):
        def write(self, name, df, location):
            plans[name] = get_physical_plan(df)
            super().write(name, df, location)

    features_df = (
        PlanRecordingPipeline(spark, table_locations(awkward_dir)).run().features()
    )
    assert_same_rows(features_df, run_reference_query("process_data", awkward_dir))
    assert ("BroadcastHashJoin" in plans["new_enriched"]) == (broadcast != "-1")
    assert len(plans) == 9
    assert not [
        name
        for name, plan in plans.items()
        if re.search("Sort|Window|ObjectHashAggregate", plan)
    ]
    assert "Exchange" not in plans["train_features"] + plans["test_features"]
