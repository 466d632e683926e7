"""Column expressions for documents, and helpers for passing input columns through an operator."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from cardloom.operators.skew import find_heavy_keys, lookup_join

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join keys with fewer rows than this are never salted, however small the other tasks are.
_MIN_HEAVY_ROWS = 200


def extract_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` (words by default). Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches returned by ``extract_matches``."""
    return size(extract_matches(text, pattern)).cast("bigint")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def document_key() -> Column:
    """Build a compact join key that distinguishes documents even if their ids are null or duplicated."""
    # Stored keys have nullable fields. Match that type, since a mismatch would add a cast and a shuffle to the join.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, digest: bigint>"
    )


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression into downstream filters and projections."""
    return explode(array(value))


def merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent half-open intervals into (``start``, ``stop``) spans. Inputs may be unsorted."""

    def merge_sorted(lows: Column, highs: Column) -> Column:
        new_starts = F.filter(
            lows, lambda start, i: coalesce(start > get(highs, i - 1), lit(True))
        )
        new_stops = F.filter(
            highs, lambda stop, i: coalesce(stop < get(lows, i + 1), lit(True))
        )
        return zip_with(
            new_starts,
            new_stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return bind_value(
        sort_array(starts),
        lambda lows: bind_value(
            sort_array(stops), lambda highs: merge_sorted(lows, highs)
        ),
    )


def covered_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def left_join_skewed(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Left-join a ``lookup`` table with one row per key, salting skewed keys by the ``salt_by`` column."""
    return lookup_join(df, lookup, find_heavy_keys(df, keys, _MIN_HEAVY_ROWS), salt_by)


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def flatten_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns. ``columns`` overwrite same-named fields or are appended."""
    projection = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    projection |= {name.lower(): column.alias(name) for name, column in columns.items()}
    return df.select(*projection.values())
