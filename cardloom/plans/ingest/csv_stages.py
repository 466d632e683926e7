"""Cleaning and enrichment as three standalone CSV-to-CSV stages.

A raw input is a CSV file of any name with a header, or a folder of such files. Invalid lines are dropped. Ordering
by ``file_name`` and ``line_no`` is a proxy for arrival order, and purchases keep those two columns as their key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cardloom.catalog import job
from cardloom.operators.reshape import create_local_frame
from cardloom.operators.tasks import run_concurrently
from cardloom.plans.ingest.deliveries import FEED_LAYOUTS, LINE_KEY, load_csv, load_feed
from cardloom.plans.preparation.merchants import consolidate_merchants
from cardloom.plans.preparation.purchases import (
    GAP_KEYS,
    add_elapsed,
    join_merchants,
    clean_purchases,
    expand_date,
)
from cardloom.sources.csv_files import read_csv, read_header, write_csv
from cardloom.sources.outputs import Output
from cardloom.sources.schemas import (
    MERCHANT_FIELDS,
    PURCHASE_FIELDS,
    TABLE_SCHEMAS,
    to_ddl,
)
from cardloom.sources.scratch import store
from cardloom.sources.tables import read_table


def clean_merchant_csv(spark: SparkSession, source: str, output: str) -> None:
    """Deduplicate a raw merchant file and write one CSV row per merchant."""
    _write_clean_merchants(
        load_csv(spark, source, FEED_LAYOUTS["merchants"])[0], output
    )


def clean_purchase_csv(
    spark: SparkSession, source: str, output: str, merchant_gap: bool = True
) -> None:
    """Clean a raw purchase file and write it as CSV with date parts and time gaps between purchases."""
    _write_clean_purchases(
        load_csv(spark, source, FEED_LAYOUTS["transactions"])[0], output, merchant_gap
    )


def enrich_csv(
    spark: SparkSession, purchases: str, merchants: str, output: str
) -> None:
    """Join the CSV outputs of the two cleaning stages."""
    purchases_df = store(read_stage(spark, purchases)).withColumn(
        "txn_id", struct(*LINE_KEY)
    )
    write_csv(
        join_merchants(purchases_df, read_stage(spark, merchants)).drop("txn_id"),
        output,
    )


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of any of the three stages, using the declared type of each column in its header."""
    raw_fields = PURCHASE_FIELDS | MERCHANT_FIELDS
    with_date_parts = expand_date(
        add_elapsed(create_local_frame(spark, [], to_ddl(raw_fields)))
    )
    suffixed_fields = {
        f"{name}_{suffix}": dtype
        for name, dtype in raw_fields.items()
        for suffix in ("transaction", "merchant")
    }
    column_types = (
        TABLE_SCHEMAS["csv_lines"]
        | dict(with_date_parts.dtypes)
        | dict.fromkeys(GAP_KEYS, "bigint")
        | suffixed_fields
    )
    return read_csv(
        spark,
        path,
        to_ddl({name: column_types[name] for name in read_header(spark, path)}),
    )


@job
def prepare_csv_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the three CSV stages on the delivered lines and return the enriched purchases read back from CSV."""
    folder = Output(spark, output)
    delivery = read_table(spark, data_dir, "csv_lines")
    load = partial(load_feed, delivery, output=folder)
    merchants_path, purchases_path, enriched_path = map(
        folder.path, ("clean_merchants", "clean_purchases", "enriched_purchases")
    )
    run_concurrently(
        spark,
        [
            lambda: _write_clean_merchants(load("merchants"), merchants_path),
            lambda: _write_clean_purchases(
                load("transactions"), purchases_path, merchant_gap=True
            ),
        ],
    )
    enrich_csv(spark, purchases_path, merchants_path, enriched_path)
    return read_stage(spark, enriched_path)


def _write_clean_merchants(merchants: DataFrame, output: str) -> None:
    write_csv(
        consolidate_merchants(merchants.withColumn("row_id", struct(*LINE_KEY))), output
    )


def _write_clean_purchases(
    purchases: DataFrame, output: str, merchant_gap: bool
) -> None:
    write_csv(
        clean_purchases(
            purchases.withColumn("txn_id", struct(*LINE_KEY)), merchant_gap
        ).drop("txn_id"),
        output,
    )
