"""Tests that the CSV stages match the Parquet jobs and can be run individually."""

from datetime import datetime

import pyarrow as pa

from cardloom.cli import main
from cardloom.plans.ingest.csv_stages import prepare_csv_delivery, read_stage
from cardloom.sources.csv_files import read_csv
from cardloom.sources.schemas import (
    MERCHANT_FIELDS,
    PURCHASE_FIELDS,
    LABELLED_CARD_FIELDS,
)
from tests.awkward_data import write_tables
from tests.comparison import assert_same_rows, run_reference_query


def compute_expected_from_lines(data_dir, staging_dir):
    """Load CSV lines, assign IDs in file order and enrich them, using reference SQL to load and enrich."""

    def load_with_row_ids(query_name, id_column):
        table = run_reference_query(query_name, data_dir).sort_by(
            [("file_name", "ascending"), ("line_no", "ascending")]
        )
        return table.append_column(
            id_column, pa.array(range(table.num_rows), pa.int64())
        )

    purchases = load_with_row_ids("load_transaction_csv", "txn_id")
    merchants = load_with_row_ids("load_merchant_csv", "row_id")
    tables_dir = write_tables(
        staging_dir,
        historical_transactions=purchases.to_pylist(),
        merchants=merchants.to_pylist(),
    )
    lines = purchases.select(["txn_id", "file_name", "line_no"])
    return (
        run_reference_query("enrich_transactions", tables_dir)
        .join(lines, "txn_id")
        .drop_columns(["source", "txn_id"])
    )


def test_generated_delivery_matches_reference(spark, small_dir, tmp_path):
    assert_same_rows(
        prepare_csv_delivery(spark, small_dir),
        compute_expected_from_lines(small_dir, tmp_path),
    )


def test_edge_case_delivery_with_hot_key_matches_reference(
    spark, awkward_dir, tmp_path, as_if_large
):
    assert_same_rows(
        prepare_csv_delivery(spark, awkward_dir),
        compute_expected_from_lines(awkward_dir, tmp_path),
    )


def test_empty_delivery(spark, tmp_path):
    result_df = prepare_csv_delivery(spark, write_tables(tmp_path))
    assert (result_df.count(), len(result_df.columns)) == (0, 48)


def test_stages_run_individually_on_single_files(spark, tmp_path):
    def write_input_csv(file_name, fields, *rows):
        lines = [
            ",".join(fields),
            *(",".join(str(row.get(field, "")) for field in fields) for row in rows),
        ]
        (tmp_path / file_name).write_text("\n".join(lines))

    def run_cli(command):
        main(command.format(tmp_path).split())

    purchases = [
        {
            "card_id": "c",
            "merchant_id": "m",
            "purchase_date": datetime(2019, 1, 1, hour),
        }
        for hour in (5, 3)
    ]
    write_input_csv("monday.txt", PURCHASE_FIELDS, *purchases)
    run_cli("clean-purchase-csv {0}/monday.txt {0}/short --no-merchant-gap")
    assert sorted(
        (row.line_no, row[-1])
        for row in read_stage(spark, tmp_path / "short").collect()
    ) == [
        (2, 7_200),
        (3, None),
    ]

    write_input_csv(
        "shops",
        MERCHANT_FIELDS,
        *({"merchant_id": "m", "avg_sales_lag3": sales} for sales in (1, 2)),
    )
    write_input_csv("cards", LABELLED_CARD_FIELDS, {"card_id": "c", "target": 0.5})
    run_cli("clean-purchase-csv {0}/monday.txt {0}/purchases")
    run_cli("clean-merchant-csv {0}/shops {0}/merchants")
    run_cli("enrich-csv {0}/purchases {0}/merchants {0}/enriched")
    run_cli("features-csv {0}/cards {0}/enriched {0}/enriched {0}/features")
    features_df = read_csv(spark, tmp_path / "features", line_breaks=False)
    assert features_df.select("card_id", "target", "avg_sales_lag3_sum").collect() == [
        ("c", 0.5, 3.0)
    ]
