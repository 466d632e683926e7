"""Tests that preparation stages keep shuffle and storage sizes small."""

import re

import pyarrow.parquet as pq

from cardloom.plans.features.stages import PreparationPipeline
from cardloom.plans.preparation.purchases import join_merchants
from cardloom.sources.tables import table_locations
from tests.comparison import assert_same_rows, get_physical_plan


def test_enrichment_prunes_calendar_columns_and_stages_are_compressed(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.debug.maxToStringFields", "100")
    plans = {}

    class PlanRecordingPipeline(PreparationPipeline):
        def write(self, name, df, location):
            plans[name] = get_physical_plan(df)
            super().write(name, df, location)

    stages = (
        PlanRecordingPipeline(spark, table_locations(awkward_dir), str(tmp_path))
        .enrich()
        .tables
    )
    scanned_columns = " ".join(
        re.findall(r"FileScan parquet \[(.*?)\]", plans["new_enriched"])
    )
    assert (
        "purchase_Elapsed" in scanned_columns and "purchase_Week" not in scanned_columns
    )
    assert_same_rows(
        stages["new_enriched"].rows,
        join_merchants(stages["new_clean"].rows, stages["merchants"].rows),
    )
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
