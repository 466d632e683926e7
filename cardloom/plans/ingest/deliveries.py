"""CSV delivery ingestion. Every line is accepted, skipped, or quarantined with a rejection reason."""

from __future__ import annotations

import csv
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cardloom.catalog import job
from cardloom.operators.numbering import number_rows
from cardloom.operators.reshape import stack_frames, union_all
from cardloom.sources.csv_files import read_lines
from cardloom.sources.csv_lines import (
    ACCEPTED,
    IS_SKIPPED,
    SKIPPED,
    PARSE_STATUSES,
    CsvLayout,
    parse_lines,
)
from cardloom.sources.outputs import Output
from cardloom.sources.schemas import (
    CARD_FIELDS,
    MERCHANT_FIELDS,
    PURCHASE_FIELDS,
    LABELLED_CARD_FIELDS,
    TABLE_SCHEMAS,
)
from cardloom.sources.scratch import store
from cardloom.sources.tables import read_table

FEED_LAYOUTS = {
    "transactions": CsvLayout(PURCHASE_FIELDS, required=("card_id", "purchase_date")),
    "merchants": CsvLayout(MERCHANT_FIELDS, required=("merchant_id",)),
    "train": CsvLayout(LABELLED_CARD_FIELDS, required=("card_id", "target")),
    "test": CsvLayout(CARD_FIELDS, required=("card_id",)),
}

# Maps each input table to its source CSV file name and feed.
CSV_FILES = {
    "train_cards": ("train.csv", "train"),
    "test_cards": ("test.csv", "test"),
    "historical_transactions": ("historical_transactions.csv", "transactions"),
    "new_merchant_transactions": ("new_merchant_transactions.csv", "transactions"),
    "merchants": ("merchants.csv", "merchants"),
}

LINE_KEY = ("file_name", "line_no")


def load_lines(lines: DataFrame, layout: CsvLayout) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and return the typed rows and the rejected lines with their ``reason``."""
    is_accepted = col("verdict") == ACCEPTED
    parsed = parse_lines(lines.filter(f"NOT ({IS_SKIPPED})"), layout)
    parsed = store(parsed.withColumn("line_text", when(~is_accepted, col("line_text"))))
    return (
        parsed.filter(is_accepted).select(*LINE_KEY, *layout.fields),
        parsed.filter(~is_accepted).select(
            *LINE_KEY, col("verdict").alias("reason"), "line_text"
        ),
    )


def load_feed(delivery: DataFrame, feed: str, output: Output) -> DataFrame:
    """Write one feed's typed table as ``FEED`` and its rejected lines as ``FEED_rejected``.

    Redelivered lines are deduplicated.
    """
    accepted, rejected = load_lines(
        delivery.filter(col("feed") == feed).distinct(), FEED_LAYOUTS[feed]
    )
    return output.tables({feed: accepted, f"{feed}_rejected": rejected})[feed]


@job
def load_transaction_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered purchase lines into a typed table keyed by file name and line number.

    ``card_id`` and ``purchase_date`` are required. Invalid lines go to ``transactions_rejected`` with the reason.
    """
    return load_feed(
        read_table(spark, data_dir, "csv_lines"), "transactions", Output(spark, output)
    )


@job
def load_merchant_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered merchant lines into a typed table. Duplicates, nulls and infinities are left for cleaning."""
    return load_feed(
        read_table(spark, data_dir, "csv_lines"), "merchants", Output(spark, output)
    )


@job
def load_card_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load train and test card lines into two typed tables and return their union with a ``dataset`` column."""
    delivery = read_table(spark, data_dir, "csv_lines")
    folder = Output(spark, output)
    cards = stack_frames(
        {feed: load_feed(delivery, feed, folder) for feed in ("train", "test")},
        "dataset",
    )
    return cards.select(*LINE_KEY, "dataset", *LABELLED_CARD_FIELDS)


@job
def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received lines and the distinct lines per parse status for each delivered file.

    Lines are parsed map-side, so their text is never shuffled. Lines from unknown feeds count as skipped.
    """
    delivery = read_table(spark, data_dir, "csv_lines")
    group_columns = ["file_name", "feed", "line_no", "verdict"]
    known_feeds = [
        parse_lines(delivery.filter(col("feed") == feed), layout)
        for feed, layout in FEED_LAYOUTS.items()
    ]
    unknown_feed_lines = delivery.filter(~col("feed").isin(*FEED_LAYOUTS)).withColumn(
        "verdict", lit(SKIPPED)
    )
    line_counts = (
        union_all(
            lines.select(*group_columns) for lines in (*known_feeds, unknown_feed_lines)
        )
        .groupBy(*group_columns)
        .count()
    )
    return line_counts.groupBy("file_name", "feed").agg(
        F.sum("count").alias("received"),
        count("*").alias("distinct_lines"),
        *[
            count_if(col("verdict") == status).alias(status)
            for status in PARSE_STATUSES
        ],
    )


def import_csv_files(
    spark: SparkSession,
    csv_dir: str,
    output: str | None = None,
    tables: Iterable[str] = tuple(CSV_FILES),
) -> dict[str, DataFrame]:
    """Convert raw CSV files into the Parquet tables of a data folder, which every other job reads.

    Purchases and merchants get their row number in the file as ``txn_id`` or ``row_id``, which cleaning uses
    as a tie-breaker. Rejected lines go to ``rejected/TABLE``. The header determines the column order, and a
    "file" may also be a folder of files with the same header. Multiline records are not supported.
    """
    folder = Output(spark, output)
    imported = {}
    for table in tables:
        file_name, feed = CSV_FILES[table]
        accepted, rejected = load_csv(
            spark, f"{csv_dir}/{file_name}", FEED_LAYOUTS[feed]
        )
        folder.table(f"rejected/{table}", rejected)
        for id_column in TABLE_SCHEMAS[table].keys() - FEED_LAYOUTS[feed].fields.keys():
            accepted = number_rows(accepted, LINE_KEY, id_column)
        imported[table] = folder.table(
            f"{table}.parquet", accepted.select(*TABLE_SCHEMAS[table])
        )
    return imported


def load_csv(
    spark: SparkSession, path: str, layout: CsvLayout
) -> tuple[DataFrame, DataFrame]:
    """Apply ``load_lines`` to a CSV file with a header, or a folder of them. Columns may be in any order."""
    lines = read_lines(spark, path)
    return load_lines(lines, _reorder_layout_by_header(lines, layout, path))


def _reorder_layout_by_header(
    lines: DataFrame, layout: CsvLayout, file_name: str
) -> CsvLayout:
    """Validate the header and return the layout with its fields in header order."""
    headers = lines.filter("line_no = 1").select("line_text").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(
            f"{file_name} must have one header line, the same in all its parts"
        )
    column_names = next(csv.reader([headers[0].line_text]), [])
    if sorted(column_names) != sorted(layout.fields):
        raise ValueError(
            f"{file_name} has the columns {column_names} instead of {list(layout.fields)}"
        )
    return CsvLayout(
        {name: layout.fields[name] for name in column_names}, layout.required
    )
