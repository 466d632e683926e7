"""Date part extraction for dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc

from cardloom.functions.text import quoted

_NUMERIC_PARTS = {
    "Year": "year({day})",
    "Month": "month({day})",
    "Week": "weekofyear({day})",
    "Day": "dayofmonth({day})",
    "Dayofweek": "weekday({day})",
    "Dayofyear": "dayofyear({day})",
}
_BOOLEAN_PARTS = {
    "Is_month_end": "{day} = last_day({day})",
    "Is_month_start": "dayofmonth({day}) = 1",
    "Is_quarter_end": "{day} = last_day({day}) AND month({day}) IN (3, 6, 9, 12)",
    "Is_quarter_start": "dayofmonth({day}) = 1 AND month({day}) IN (1, 4, 7, 10)",
    "Is_year_end": "dayofmonth({day}) = 31 AND month({day}) = 12",
    "Is_year_start": "dayofyear({day}) = 1",
}
ALL_PARTS = (*_NUMERIC_PARTS, *_BOOLEAN_PARTS, "Elapsed")


def epoch_seconds(expr: str) -> str:
    """Convert a date or timestamp, interpreted as UTC, to Unix epoch seconds, rounding down."""
    ts = f"CAST({expr} AS TIMESTAMP_NTZ)"
    return f"(unix_date(date({expr})) * 86400L + hour({ts}) * 3600 + minute({ts}) * 60 + second({ts}))"


def month_start(expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({expr}), 'month')"


def calendar_parts(
    column: str, prefix: str, parts: Sequence[str] = ALL_PARTS
) -> list[str]:
    """Build one expression, aliased ``prefix + part``, for each requested part of a date or timestamp column.

    ``Week`` is the ISO week, ``Dayofweek`` is 0 on Monday and ``Elapsed`` is Unix epoch seconds.
    A null date yields null numeric parts and false flags.
    """
    date_expr = f"date({quoted(column)})"
    expressions = {
        **{
            part: template.format(day=date_expr)
            for part, template in _NUMERIC_PARTS.items()
        },
        **{
            part: f"coalesce({template.format(day=date_expr)}, FALSE)"
            for part, template in _BOOLEAN_PARTS.items()
        },
        "Elapsed": epoch_seconds(quoted(column)),
    }
    return [f"{expressions[part]} AS {quoted(prefix + part)}" for part in parts]


def calendar_parts_from_epoch(
    unix_seconds: pa.Array, parts: Sequence[str]
) -> list[pa.Array]:
    """Compute ``calendar_parts`` from epoch seconds with Arrow inside a task, once per distinct day."""
    encoded_days = pc.floor_temporal(
        unix_seconds.cast(pa.timestamp("s")), unit="day"
    ).dictionary_encode()
    days = encoded_days.dictionary
    numeric_parts = {
        "Year": pc.year(days),
        "Month": pc.month(days),
        "Week": pc.iso_week(days),
        "Day": pc.day(days),
        "Dayofweek": pc.day_of_week(days),
        "Dayofyear": pc.day_of_year(days),
    }
    boolean_parts = {
        f"Is_{unit}_{boundary}": pc.equal(pc.floor_temporal(day, unit=unit), day)
        for boundary, day in {
            "start": days,
            "end": pc.add(days, pa.scalar(86_400, pa.duration("s"))),
        }.items()
        for unit in ("month", "quarter", "year")
    }

    def decode_part(part: str) -> pa.Array:
        if part in boolean_parts:
            return boolean_parts[part].take(encoded_days.indices).fill_null(False)
        return numeric_parts[part].cast(pa.int32()).take(encoded_days.indices)

    return [decode_part(part) for part in parts]
