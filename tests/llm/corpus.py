"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardloom.operators.reshape import create_local_frame

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns (ignoring case), plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key origin count size words lines spans root serial label tokens block rank copies fingerprint pattern "
    "weight window content position Shard KEPT entities sections a.b x`y"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random nonsense words, with a line break every 40 words."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la mé ni po ru sa tü".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    separators = (
        ".\n" if index % 40 == 39 else ". " if index % 8 == 7 else " "
        for index in range(num_words)
    )
    return (
        "".join(word + sep for word, sep in zip(words, separators))
        .rstrip(". \n")
        .capitalize()
        + "."
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\r\x0b ", "a"),
        (4, "one", ""),
        (5, "İstanbul ÉCOLE Straße K no break 😀😀 漢字 \x00 nul\u0085next", "é"),
        (6, generate_text(6, 30_000), "b"),
        (7, generate_text(7, 60), "b"),
        (7, generate_text(7, 60), "b"),
        (7, generate_text(70, 45), "a"),
        (8, generate_text(7, 60), None),
        (None, generate_text(9, 50), "a"),
        (None, generate_text(7, 60), "b"),
        (None, None, None),
        (-(2**63), generate_text(10, 25), "B"),
        (2**63 - 2, generate_text(10, 25).upper(), "B"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with the given number of partitions."""
    return create_local_frame(spark, rows, SCHEMA).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())
