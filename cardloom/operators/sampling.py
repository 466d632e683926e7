"""Deterministic splitting, sampling and class balancing.

All randomness comes from a hash of the seed and each row's unique key. Results are therefore independent of row
order and partitioning, and stable across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from cardloom.functions.text import quoted
from cardloom.operators.numbering import number_rows
from cardloom.operators.reshape import select_columns
from cardloom.operators.skew import shuffle_partitions

TRAIN, VALIDATION = "train", "validation"

# The cutoff search resolves this many hash bits per scan, and stops once at most MAX_BOUNDARY_ROWS rows remain.
_BITS_PER_SCAN = 12
MAX_BOUNDARY_ROWS = 10_000
# Maximum number of copies of one row that a task generates at a time.
COPIES_PER_CHUNK = 10_000


def add_split(
    df: DataFrame, key: str, seed: int, validation_fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Add a ``split`` column: 'validation' for exactly the given fraction of rows (rounded up), otherwise 'train'."""
    is_validation = choose_rows(
        df, key, seed, lambda row_count: math.ceil(row_count * validation_fraction)
    )
    return df.withColumn("split", when(is_validation, VALIDATION).otherwise(TRAIN))


def sample_rows(df: DataFrame, key: str, seed: int, fraction: Fraction) -> DataFrame:
    """Sample exactly ``fraction`` of the rows without replacement, rounding the sample size half to even."""
    return df.filter(
        choose_rows(df, key, seed, lambda row_count: round(row_count * fraction))
    )


def choose_rows(
    df: DataFrame, key: str, seed: int, size: Callable[[int], int]
) -> Column:
    """Return a predicate that selects ``size(n)`` random rows out of the ``n`` rows in ``df``.

    The rows with the lowest hashes are selected. Counting rows by hash prefix finds the cutoff in a few scans
    of the key column, which avoids sorting or shuffling the full dataset.
    """
    row_hash = _seeded_hash(key, seed)
    candidates = df.select(row_hash.alias("draw"), col(key).alias("key"))
    remaining = None
    for shift in range(64 - _BITS_PER_SCAN, 0, -_BITS_PER_SCAN):
        prefix = shiftright("draw", shift)
        bucket_counts = sorted(candidates.groupBy(prefix).count().collect())
        if remaining is None:
            remaining = size(sum(row_count for _, row_count in bucket_counts))
            if remaining <= 0:
                return lit(False)
        for bucket, row_count in bucket_counts:
            if remaining <= row_count:
                break
            remaining -= row_count
        else:
            raise ValueError("cannot choose more rows than there are")
        candidates = candidates.filter(prefix == bucket)
        if row_count <= MAX_BOUNDARY_ROWS:
            break
    cutoff = candidates.orderBy("draw", "key").offset(remaining - 1).first()
    return (row_hash < cutoff.draw) | (
        (row_hash == cutoff.draw) & (col(key) <= cutoff.key)
    )


def replicate_rows(df: DataFrame, condition: Column, extra_copies: int) -> DataFrame:
    """Add ``extra_copies`` copies of each row matching ``condition``. Original rows have ``copy_no`` 0."""
    max_copy_no = when(condition, extra_copies).otherwise(0)
    return df.withColumn("copy_no", explode(sequence(lit(0), max_copy_no)))


def add_balancing_draws(
    df: DataFrame, key: str, is_minority: Column, seed: int
) -> DataFrame:
    """Add ``draws``: how often each row occurs after oversampling the minority class to match the majority.

    Each majority row occurs once and samples one minority row, with replacement. Models use the count as a
    weight; ``repeat_rows`` expands it into rows. ``df`` is scanned several times.
    """
    majority = df.filter(~is_minority)
    minority = number_rows(df.filter(is_minority), [quoted(key)], "_slot")
    sampled_index = pmod(_seeded_hash(key, seed), lit(max(minority.count(), 1))) + 1
    draw_counts = majority.groupBy(sampled_index.alias("_slot")).agg(
        F.count("*").alias("draws")
    )
    resampled = (
        minority.join(draw_counts, "_slot", "left").drop("_slot").fillna({"draws": 0})
    )
    return majority.withColumn("draws", lit(1).cast("bigint")).unionByName(resampled)


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in column ``times``, replacing that column with a 1-based ``copy_no``.

    Rows with very large counts are split into chunks that are exploded in separate tasks.
    """
    count = col(times)
    single_chunk = df.filter(count.between(1, COPIES_PER_CHUNK)).withColumn(
        "_first", lit(1).cast("bigint")
    )
    multi_chunk = (
        df.filter(count > COPIES_PER_CHUNK)
        .withColumn("_first", explode(sequence(lit(1), count, lit(COPIES_PER_CHUNK))))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    copy_no = explode(
        sequence("_first", least(col("_first") + COPIES_PER_CHUNK - 1, count))
    )
    copies = single_chunk.unionByName(multi_chunk).withColumn("copy_no", copy_no)
    return select_columns(
        copies, [*(name for name in df.columns if name != times), "copy_no"]
    )


def add_balanced_weights(df: DataFrame, positive: Column) -> DataFrame:
    """Add a ``weight`` column with mean 1 that gives each of the two classes, if present, the same total weight."""
    class_counts = dict(df.groupBy(positive).count().collect())
    weights = {
        label: sum(class_counts.values()) / (len(class_counts) * size)
        for label, size in class_counts.items()
    }
    weight = when(positive, weights.get(True, 0.0)).otherwise(weights.get(False, 0.0))
    return df.withColumn("weight", weight)


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), key)
