"""Aggregates for categorical values. Each uses fixed-size state, allowing partial aggregation before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from cardloom.functions.text import sql_literal


def summarise_flag(flag: str) -> str:
    """Return 'Both' if the group has both yes and no flags, 'Y' if it has only yes flags, and 'N' otherwise."""
    has_yes = f"bool_or({flag} IN ('Y', 'Both'))"
    has_no = f"bool_or({flag} IN ('N', 'Both'))"
    return f"CASE WHEN {has_yes} AND {has_no} THEN 'Both' WHEN {has_yes} THEN 'Y' ELSE 'N' END"


def level_rank(value: str, levels: Sequence[str]) -> str:
    """Return the zero-based index of the value in ``levels``, or null if it is not listed."""
    cases = " ".join(
        f"WHEN {sql_literal(level)} THEN {rank}" for rank, level in enumerate(levels)
    )
    return f"CASE {value} {cases} END"


def highest_level(value: str, levels: Sequence[str]) -> str:
    """Return the group's highest level, or null if it has none. ``levels`` must be in ascending order."""
    cases = " ".join(
        f"WHEN {rank} THEN {sql_literal(level)}" for rank, level in enumerate(levels)
    )
    return f"CASE max({level_rank(value, levels)}) {cases} END"


def first_non_null(value: str, order_by: str) -> str:
    """Return the group's first non-null value, ordered by ``order_by``."""
    return f"min_by({value}, IF({value} IS NULL, NULL, {order_by}))"


def share_of(value: str, category: bool | int | str) -> str:
    """Return the fraction of the group's non-null values equal to ``category``, or null if all values are null."""
    return f"try_divide(count_if({value} = {sql_literal(category)}), count({value}))"


def top_among(value: str, domain: Sequence[bool | int | str]) -> str:
    """Return the group's mode, breaking ties by smallest value. Assumes all values are in ``domain``."""
    counts = {
        sql_literal(category): f"count_if({value} = {sql_literal(category)})"
        for category in sorted(domain)
    }
    cases = " ".join(
        f"WHEN {count} THEN {category}" for category, count in counts.items()
    )
    return f"CASE greatest(1, {', '.join(counts.values())}) {cases} END"


def distinct_among(value: str, domain: Sequence[bool | int | str]) -> str:
    """Count the group's distinct values. Assumes all values are in ``domain``."""
    return " + ".join(
        f"least(count_if({value} = {sql_literal(category)}), 1)" for category in domain
    )
