"""Streaming job that incrementally updates the cleaned merchants table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardloom.catalog import job
from cardloom.plans.preparation.merchants import consolidate_merchants
from cardloom.sources.outputs import Output
from cardloom.sources.versioned import KeyedTable
from cardloom.streaming.arrivals import read_table_stream, upsert_aggregates


@job
def stream_merchant_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the merchants affected by new or duplicate records. State per merchant has a fixed size."""
    output_folder = Output(spark, output)
    merchants = consolidate_merchants(read_table_stream(spark, data_dir, "merchants"))
    table = KeyedTable(
        spark, output_folder.path("merchants"), merchants.schema, "merchant_id"
    )
    upsert_aggregates(merchants, output_folder, table)
    return table.read()
