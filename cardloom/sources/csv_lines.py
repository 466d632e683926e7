"""Strictly parse raw CSV lines into typed columns, with a parse status for every line.

Spark's CSV reader silently repairs malformed quoting and trims numbers. Every input line must be
accounted for, so this module validates the text against regular expressions before casting it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from cardloom.functions.text import sql_literal, quoted

SKIPPED, ACCEPTED = "skipped", "accepted"
PARSE_STATUSES = (SKIPPED, "bad_shape", "bad_value", "missing_required", ACCEPTED)
IS_SKIPPED = "line_no = 1 OR coalesce(line_text, '') = ''"

# Input values that are treated as null.
MISSING_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Maps each data type to its validation pattern and SQL cast template.
_TYPE_PARSERS = {
    "int": (r"-?\d++(?:\.0)?", "try_cast(substring_index({text}, '.', 1) AS INT)"),
    "bigint": (
        r"-?\d++(?:\.0)?",
        "try_cast(substring_index({text}, '.', 1) AS BIGINT)",
    ),
    "double": (
        r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?|-?inf",
        "try_cast({text} AS DOUBLE)",
    ),
    "date": (r"(?!0000)\d{4}-\d\d", "try_cast({text} AS DATE)"),
    "timestamp_ntz": (
        r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
        "try_cast({text} AS TIMESTAMP_NTZ)",
    ),
}


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV record: its ordered fields and which of them are required.

    A ``date`` field holds a month such as ``2017-03`` and is parsed as the first day of that month.
    """

    fields: Mapping[str, str]
    required: tuple[str, ...]


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add typed columns and a parse status, ``verdict``, to rows with ``line_no`` and ``line_text``.

    The status is the first match among 'skipped' (header or blank), 'bad_shape' (malformed quoting or
    wrong field count), 'bad_value', 'missing_required' and 'accepted'. Requires no shuffle.
    """
    field_exprs = {
        name: f"get(_fields, {index})" for index, name in enumerate(layout.fields)
    }
    # The generator blocks predicate pushdown, so a downstream filter on the status cannot inline the
    # split expression into each of its conditions.
    split_df = lines_df.withColumn(
        "_fields", explode(array(_split_fields(col("line_text"))))
    )
    typed_df = split_df.selectExpr(
        "*",
        *[
            f"{_build_cast_expr(field_exprs[name], dtype)} AS {quoted(name)}"
            for name, dtype in layout.fields.items()
        ],
    )
    bad_value_checks = [
        f"({expr} IS NOT NULL AND {quoted(name)} IS NULL)"
        for name, expr in field_exprs.items()
    ]
    null_checks = [f"{quoted(name)} IS NULL" for name in layout.required]
    status_expr = f"""CASE
        WHEN {IS_SKIPPED} THEN '{SKIPPED}'
        WHEN _fields IS NULL OR size(_fields) != {len(layout.fields)} THEN 'bad_shape'
        WHEN exists(array({", ".join(bad_value_checks)}), misfit -> misfit) THEN 'bad_value'
        WHEN {" OR ".join(null_checks) or "FALSE"} THEN 'missing_required'
        ELSE '{ACCEPTED}' END"""
    return typed_df.withColumn("verdict", F.expr(status_expr)).drop("_fields")


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with null for missing values. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, _unquote),
    )
    return transform(fields, lambda field: when(~field.isin(*MISSING_MARKERS), field))


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def _build_cast_expr(field_expr: str, dtype: str) -> str:
    if dtype == "string":
        return field_expr
    pattern, cast_template = _TYPE_PARSERS[dtype]
    anchored_pattern = sql_literal(rf"\A(?:{pattern})\z")
    return f"IF({field_expr} RLIKE {anchored_pattern}, {cast_template.format(text=field_expr)}, NULL)"
