"""Generators for a small synthetic test dataset in which nearly every row contains an edge case."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardloom.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BUSY_CARD, BUSY_MERCHANT = "c0", "m0"
EDGE_CASE_STRINGS = [
    "",
    " ",
    "m1 ",
    "M1",
    "m1 ",
    "é",
    "é",
    "￮",
    "😀",
    'a,"b"',
    "x\ny",
    "x\r\ny",
    "x\ry",
    "\\",
    "'",
]
EDGE_CASE_STRINGS += ["#x", "NaN", "null", "${env:HOME}", "z" * 3_000]


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema of the named input table. Missing columns are null."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, with purchases skewed towards one card, one merchant and one duplicated row."""
    rng = random.Random(seed)
    return {
        "train_cards": [
            _make_card(rng, index) | {"target": _target(rng)} for index in range(70)
        ],
        "test_cards": [
            _make_card(rng, index) | {"feature_1": index % 7} for index in range(68, 95)
        ],
        "historical_transactions": _make_purchases(rng, 1_500),
        "new_merchant_transactions": _make_purchases(rng, 300),
        "merchants": _make_merchants(rng),
        "csv_lines": _make_csv_lines(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, odds: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < odds else default


def _make_card(rng: random.Random, index: int) -> dict:
    return {
        "card_id": f"c{index}",
        "first_active_month": _maybe_edge_case(
            rng, date(rng.randint(2011, 2017), rng.randint(1, 12), 1), None
        ),
        "feature_1": _maybe_edge_case(rng, rng.randint(1, 5), None),
        "feature_2": _maybe_edge_case(rng, rng.randint(1, 3), None, 10, -1),
        "feature_3": rng.randint(0, 1),
    }


def _target(rng: random.Random) -> float:
    return _maybe_edge_case(
        rng, rng.gauss(0, 2), -33.2, -33.2, -33.2, -30.0, -27.0, -25.0, odds=0.3
    )


def _make_purchases(rng: random.Random, num_rows: int) -> list[dict]:
    edge_dates = [
        datetime(2017, 1, 1),
        datetime(2017, 12, 31, 23, 59, 59, 999_999),
        datetime(2016, 2, 29, 12),
    ]
    edge_dates += [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2017, 3, 12, 2, 30),
        datetime(2017, 9, 30),
    ]
    rows = []
    for _ in range(num_rows * 4 // 5):
        timestamp = datetime(2017, 1, 1) + timedelta(
            seconds=rng.randrange(400 * 86_400)
        )
        amount = _maybe_edge_case(
            rng,
            rng.gauss(0, 3),
            0.0,
            -0.0,
            -0.5,
            -0.25,
            -0.1,
            0.3,
            2.5,
            None,
            math.nan,
            odds=0.6,
        )
        card_id = _maybe_edge_case(
            rng, f"c{rng.randrange(5, 100)}", BUSY_CARD, odds=0.3
        )
        rows.append(
            {
                "card_id": _maybe_edge_case(rng, card_id, "", "C7", odds=0.01),
                "merchant_id": _maybe_edge_case(
                    rng,
                    _maybe_edge_case(
                        rng, f"m{rng.randrange(45)}", BUSY_MERCHANT, None, odds=0.5
                    ),
                    *EDGE_CASE_STRINGS,
                ),
                "purchase_date": _maybe_edge_case(
                    rng,
                    timestamp,
                    *edge_dates,
                    edge_dates[0] + timedelta(microseconds=7),
                    odds=0.2,
                ),
                "purchase_amount": _maybe_edge_case(
                    rng, amount, math.inf, -math.inf, odds=0.3 * card_id.endswith("9")
                ),
                "installments": _maybe_edge_case(
                    rng, rng.randint(0, 12), None, -1, 999
                ),
                "month_lag": _maybe_edge_case(rng, rng.randint(-13, 0), None),
                "authorized_flag": _maybe_edge_case(
                    rng, rng.choice("YYN"), None, "y", "", "Y "
                ),
                "category_1": _maybe_edge_case(rng, rng.choice("YN"), None, "Both"),
                "category_2": _maybe_edge_case(
                    rng, rng.randint(1, 5), None, 10, odds=0.4
                ),
                "category_3": _maybe_edge_case(
                    rng, rng.choice("ABC"), None, *EDGE_CASE_STRINGS
                ),
                "merchant_category_id": _maybe_edge_case(
                    rng, rng.randint(1, 4), None, -1, 2**62 + 1
                ),
                "subsector_id": _maybe_edge_case(rng, rng.randint(1, 12), None, -1),
                "city_id": _maybe_edge_case(
                    rng, rng.randint(1, 30), None, -1, odds=0.4
                ),
                "state_id": _maybe_edge_case(rng, rng.randint(1, 3), None, odds=0.7),
            }
        )
    hot_row = next(row for row in rows if row["card_id"] == BUSY_CARD)
    rows += [
        rng.choice(rows) if index % 5 == 0 else hot_row
        for index in range(num_rows - len(rows))
    ]
    rng.shuffle(rows)
    return [
        row | {"txn_id": 3 * index + 2**55 * (index % 2)}
        for index, row in enumerate(rows)
    ]


def _make_merchants(rng: random.Random) -> list[dict]:
    merchant_ids = [f"m{index}" for index in range(40)] + EDGE_CASE_STRINGS[:9]
    rows = []
    for merchant_id in (
        merchant_ids + rng.choices(merchant_ids, k=25) + [BUSY_MERCHANT] * 35
    ):
        row = {"merchant_id": merchant_id}
        infinities = [math.inf, -math.inf] * merchant_id.endswith("7")
        for column, dtype in list(TABLE_SCHEMAS["merchants"].items())[2:]:
            if dtype == "double":
                row[column] = _maybe_edge_case(
                    rng,
                    rng.lognormvariate(0, 1),
                    None,
                    math.nan,
                    0.0,
                    -0.0,
                    *infinities * 3,
                )
            elif dtype == "string":
                default = rng.choice("ABCDE" if "range" in column else "YN")
                row[column] = _maybe_edge_case(
                    rng, default, None, "", "a", "Z", "Both", "Y ", odds=0.3
                )
            else:
                row[column] = _maybe_edge_case(
                    rng, rng.randint(1, 12), None, -1, odds=0.2
                )
        rows.append(row)
    rows += rng.choices(rows, k=12)
    rng.shuffle(rows)
    return [row | {"row_id": 2**60 + 7 * index} for index, row in enumerate(rows)][::-1]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    valid_lines = {
        "transactions": "c1,m1,2017-03-09 14:05:00,-0.5,1,-3,Y,N,2.0,A,5,6,7,8",
        "merchants": "m1,7,2,3,0.5,1e-3,N,E,D,1.5,inf,3,0.7,-inf,6,.5,2.,12,Y,-1,4,1.0",
        "train": "c1,2017-03,1,2,0,-33.2",
        "test": "c1,2011-12,5,3,1",
        "Train": "c1,2017-03,1,2,0,0.1",
    }
    # Deliberately corrupted fields.
    corrupt_fields = [
        "",
        "NA",
        "NaN",
        '""',
        '"NA"',
        "nan",
        " 1",
        "1 ",
        "1.00",
        "1.5",
        "+1",
        "-0",
        "007",
        "1e3",
        "1d",
    ]
    corrupt_fields += [
        "2147483648",
        "9223372036854775808",
        "٣",
        '"1"',
        '"a,""b"""',
        '"open',
        '"a"b',
        'a"b',
        "1,1",
        "é",
        "1\n",
    ]
    corrupt_fields += [
        "2017-13",
        "2017-3",
        "2017-03-01",
        "2017-02-29 00:00:00",
        "2017-03-09 24:00:00",
        "2017-03-12 02:30:00",
    ]
    corrupt_fields += [
        "Infinity",
        "2017-03-09 14:05:60",
        "2017-03-09T14:05:00",
        '"' + 'x""' * 9_000 + '"',
    ]
    rows = []
    for feed, line in valid_lines.items():
        fields = line.split(",")
        lines = [
            "header",
            line,
            None,
            "",
            " ",
            line + ",",
            line[:9],
            line * 400,
            ",".join(f'"{f}"' for f in fields),
        ]
        for index in range(min(len(fields), 11)):
            lines += [
                ",".join([*fields[:index], field, *fields[index + 1 :]])
                for field in corrupt_fields
            ]
        rows += [
            {
                "file_name": f"{feed}.csv",
                "line_no": line_no,
                "feed": feed,
                "line_text": text,
            }
            for line_no, text in enumerate(lines, start=1)
        ]
    return rows + rng.choices(rows, k=60)
