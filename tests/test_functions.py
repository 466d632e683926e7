"""Tests for column expressions against hand-computed or Python reference values."""

import calendar
import math
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from cardloom.functions.aggregates import first_non_null, summarise_flag, highest_level
from cardloom.functions.calendar import calendar_parts
from cardloom.functions.numbers import finite_or_null, floor_divide, sign_label
from cardloom.functions.text import sql_literals, quoted
from cardloom.operators.reshape import create_local_frame
from tests.awkward_data import EDGE_CASE_STRINGS


def aggregate_groups(spark, groups, agg_expr, value_type="string"):
    rows = [
        (group, -index, value)
        for group, values in enumerate(groups)
        for index, value in enumerate(values)
    ]
    df = create_local_frame(spark, rows, f"key int, place int, value {value_type}")
    return [
        value for _, value in sorted(df.groupBy("key").agg(expr(agg_expr)).collect())
    ]


def test_sql_literals_round_trip(spark):
    values = [
        None,
        True,
        -(2**63),
        0.1,
        -1e-300,
        math.inf,
        -math.inf,
        *EDGE_CASE_STRINGS,
    ]
    assert (
        list(spark.sql(f"SELECT struct({sql_literals(values)})").first()[0]) == values
    )


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert (
        spark.range(1).toDF("a.b `c`").selectExpr(f"{quoted('a.b `c`')} + 1").first()[0]
        == 1
    )


def test_numeric_functions_handle_null_and_non_finite_values(spark):
    df = create_local_frame(
        spark, [(x,) for x in (2.0, -0.0, -math.inf, math.nan, None)], "x double"
    )
    assert df.selectExpr(finite_or_null("x"), sign_label("x")).collect() == [
        (2.0, "positive"),
        (0.0, "zero"),
        (None, "negative"),
        (None, "missing"),
        (None, "missing"),
    ]


def test_floor_division_rounds_down(spark):
    assert [
        row[0] for row in spark.range(-4, 4).selectExpr(floor_divide("id", 3)).collect()
    ] == [number // 3 for number in range(-4, 4)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
        min_size=30,
        max_size=30,
    )
)
def test_calendar_parts_match_python(spark, random_timestamps):
    timestamps = random_timestamps + [
        datetime(2016, 1, 1, 2, 30) + timedelta(days=days) for days in range(368)
    ]
    df = create_local_frame(spark, [(ts,) for ts in timestamps], "at timestamp_ntz")
    for ts, parts in zip(
        timestamps, df.selectExpr(*calendar_parts("at", "")).collect()
    ):
        is_month_start = ts.day == 1
        is_month_end = ts.day == calendar.monthrange(ts.year, ts.month)[1]
        assert parts.asDict() == {
            "Year": ts.year,
            "Month": ts.month,
            "Week": ts.isocalendar().week,
            "Day": ts.day,
            "Dayofweek": ts.weekday(),
            "Dayofyear": ts.timetuple().tm_yday,
            "Is_month_end": is_month_end,
            "Is_month_start": is_month_start,
            "Is_quarter_end": is_month_end and ts.month % 3 == 0,
            "Is_quarter_start": is_month_start and ts.month % 3 == 1,
            "Is_year_end": is_month_end and ts.month == 12,
            "Is_year_start": is_month_start and ts.month == 1,
            "Elapsed": (ts - datetime(1970, 1, 1)) // timedelta(seconds=1),
        }


def test_null_date_yields_null_numeric_parts_and_false_flags(spark):
    months = create_local_frame(spark, [(date(2017, 1, 1),), (None,)], "month date")
    parts = months.selectExpr(
        *calendar_parts("month", "m", ["Week", "Is_year_start", "Elapsed"])
    )
    assert parts.collect() == [(52, True, 1_483_228_800), (None, False, None)]


def test_summarise_flag_returns_y_n_or_both(spark):
    groups = [["Y", "N"], ["Both"], ["Y", None, "n"], ["N"], [None], ["y", "Y "]]
    assert aggregate_groups(spark, groups, summarise_flag("value")) == [
        "Both",
        "Both",
        "Y",
        "N",
        "N",
        "N",
    ]


def test_highest_level_follows_the_declared_order(spark):
    groups = [["C", "A", "E"], ["E", "Z"], ["a", None]]
    assert aggregate_groups(spark, groups, highest_level("value", "EDCBA")) == [
        "A",
        "E",
        None,
    ]


def test_first_non_null_skips_nulls(spark):
    groups = [[8, 7, None], [None]]
    assert aggregate_groups(spark, groups, first_non_null("value", "place"), "int") == [
        7,
        None,
    ]
