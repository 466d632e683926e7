"""Safe quoting of identifiers and literals in SQL expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .-]*")


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: bool | int | float | str | None) -> str:
    """Format a Python value as a SQL literal.

    Strings with special characters are hex-encoded so that escaping rules and parser settings cannot alter them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if not isinstance(value, str):
        raise TypeError(f"cannot write a {type(value).__name__} as a SQL constant")
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def sql_literals(values: Iterable[bool | int | float | str | None]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)
