"""Tests for CSV line parsing, raw file import and lossless export."""

import math
import random
from datetime import date, datetime

import pytest

from cardloom.operators.reshape import create_local_frame
from cardloom.plans.ingest.deliveries import import_csv_files, load_card_csv
from cardloom.plans.preparation.purchases import enriched_csv_round_trip
from cardloom.sources.csv_files import read_csv, read_lines, replace_csv, write_csv
from cardloom.sources.csv_lines import CsvLayout, parse_lines
from cardloom.sources.filesystem import Folder
from cardloom.sources.tables import read_table
from tests.awkward_data import EDGE_CASE_STRINGS, write_tables
from tests.comparison import assert_same_rows, collect_by_key

# Synthetic CSV lines, most of them deliberately malformed.
EXPECTED_PARSE_STATUSES = {
    "a,1,2017-03": "accepted",
    '"a,""b""","3.0",""': "accepted",
    " a ,NA,NaN": "accepted",
    "": "skipped",
    "a,1": "bad_shape",
    "a,1,2017-03,": "bad_shape",
    '"a,1,2017-03': "bad_shape",
    '"a"b,1,2017-03': "bad_shape",
    'a"b,1,2017-03': "bad_shape",
    "name,count,month": "bad_value",
    "a, 1,2017-03": "bad_value",
    "a,1.5,2017-03": "bad_value",
    "a,2147483648,2017-03": "bad_value",
    "a,1,2017-13": "bad_value",
    ",two,2017-03": "bad_value",
    '"NA",1,2017-03': "missing_required",
}


def test_parse_lines_assigns_first_matching_status(spark):
    lines_df = create_local_frame(
        spark,
        enumerate(["a,0,", *EXPECTED_PARSE_STATUSES], start=1),
        "line_no bigint, line_text string",
    )
    layout = CsvLayout(
        {"name": "string", "count": "int", "month": "date"}, required=("name",)
    )
    parsed = collect_by_key(parse_lines(lines_df, layout), "line_text")
    assert {text: row.verdict for text, row in parsed.items()} == {
        "a,0,": "skipped",
        **EXPECTED_PARSE_STATUSES,
    }
    assert [row[2:5] for row in parsed.values() if row.verdict == "accepted"] == [
        ("a", 1, date(2017, 3, 1)),
        ('a,"b"', 3, None),
        (" a ", None, None),
    ]


def test_rejected_lines_are_written_with_reason(spark, tmp_path):
    texts = ["header", "c1,2017-03,1,2,0,0.5", "c2,2017-03,1,2,0,", "c3,2017"]
    lines = [
        {"file_name": "a", "feed": "train", "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    load_card_csv(
        spark,
        write_tables(tmp_path / "data", csv_lines=lines * 2),
        str(tmp_path / "out"),
    )
    assert spark.read.parquet(str(tmp_path / "out/train")).count() == 1
    assert sorted(
        spark.read.parquet(str(tmp_path / "out/train_rejected")).collect()
    ) == [
        ("a", 3, "missing_required", texts[2]),
        ("a", 4, "bad_shape", texts[3]),
    ]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_export_round_trip_is_lossless(spark, tmp_path, compression):
    rng = random.Random(0)
    texts = EDGE_CASE_STRINGS[1:] + [
        "".join(rng.choices(' \t",\\\r\n#aé\0', k=rng.randint(1, 6)))
        for _ in range(2_000)
    ]
    numbers = [
        math.inf,
        -math.inf,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        0.1 + 0.2,
        None,
    ]
    timestamps = [
        datetime(2017, 3, 12, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 7),
        None,
    ]
    rows = [
        (
            text,
            2**63 - 1 - index,
            numbers[index % 7],
            index % 2 == 0,
            timestamps[index % 3],
            text,
        )
        for index, text in enumerate(texts)
    ]
    df = create_local_frame(
        spark,
        rows,
        "first string, id bigint, x double, even boolean, at timestamp_ntz, last string",
    )
    write_csv(df, tmp_path / "csv", compression)
    assert_same_rows(read_csv(spark, tmp_path / "csv", df.schema), df, tolerance=0)


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,x,name\n1,0.5,a\n2,,b\n")
    assert read_csv(spark, tmp_path).dtypes == [
        ("id", "int"),
        ("x", "double"),
        ("name", "string"),
    ]


def test_export_overwrites_previous_export(spark, tmp_path):
    def run_export(name, txn_ids):
        rows = [
            {"txn_id": txn_id, "card_id": "c1", "purchase_date": datetime(2017, 1, 1)}
            for txn_id in txn_ids
        ]
        data_dir = write_tables(tmp_path / name, historical_transactions=rows)
        return sorted(
            row.txn_id
            for row in enriched_csv_round_trip(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        )

    assert run_export("first", [1, 2]) == [1, 2]
    assert run_export("second", [3]) == [3]
    raw_df = spark.read.csv(
        str(tmp_path / "out/historical"), header=True, recursiveFileLookup=True
    )
    assert [row.txn_id for row in raw_df.collect()] == ["3"]


def test_export_refuses_to_overwrite_unrelated_file(spark, tmp_path):
    (tmp_path / "notes").write_text("someone else's")
    with pytest.raises(FileExistsError):
        replace_csv(spark.range(1), Folder(spark, str(tmp_path)), "notes")


def test_line_numbers_continue_across_file_splits(spark, tmp_path, configure):
    for name in ("a", "b"):
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 2_001))
        )
    configure("spark.sql.files.maxPartitionBytes", "3000")
    lines = read_lines(spark, tmp_path).collect()
    assert len(lines) == 4_000
    assert all(
        line.line_text == f"{line.file_name[-1]}{line.line_no}" for line in lines
    )


def test_import_converts_raw_files_to_tables(spark, tmp_path):
    (tmp_path / "test.csv").write_text(
        "first_active_month,card_id,feature_1,feature_2,feature_3\r\n2017-04,c9,3,,1\r\n"
    )
    (tmp_path / "historical_transactions.csv").write_text(
        "authorized_flag,card_id,city_id,category_1,installments,category_3,merchant_category_id,merchant_id,"
        "month_lag,purchase_amount,purchase_date,category_2,state_id,subsector_id\n"
        "Y,c2,88,N,0,A,80,m1,-8,-0.7,2017-06-25 15:33:07,1.0,16,37\n"
        "cut,short\n"
        "N,c1,88,N,0,,80,,-7,inf,2017-07-15 12:10:45,,16,37\n"
    )
    data_dir = str(tmp_path / "data")
    import_csv_files(
        spark, str(tmp_path), data_dir, ["test_cards", "historical_transactions"]
    )
    assert read_table(spark, data_dir, "test_cards").collect() == [
        ("c9", date(2017, 4, 1), 3, None, 1)
    ]
    purchases_df = read_table(spark, data_dir, "historical_transactions")
    assert sorted(
        purchases_df.select(
            "txn_id", "card_id", "purchase_amount", "category_2"
        ).collect()
    ) == [
        (1, "c2", -0.7, 1),
        (2, "c1", math.inf, None),
    ]
    rejected_df = spark.read.parquet(f"{data_dir}/rejected/historical_transactions")
    assert rejected_df.select("line_no", "reason").collect() == [(3, "bad_shape")]


def test_import_rejects_file_with_missing_column(spark, tmp_path):
    (tmp_path / "test.csv").write_text(
        "card_id,feature_1,feature_2,feature_3\nc9,3,1,1\n"
    )
    with pytest.raises(ValueError, match="first_active_month"):
        import_csv_files(spark, str(tmp_path), tables=["test_cards"])
