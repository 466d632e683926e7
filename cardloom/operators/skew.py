"""Data skew handling: detect heavy keys, which have too many rows for one task, and spread them across tasks.

Heavy keys are detected from a sample, but the sample only selects between plans that give the same result.
Every row is processed regardless of how its key is classified.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from cardloom.functions.text import sql_literals, quoted
from cardloom.operators.parcels import (
    BUCKET,
    PackedRows,
    hash_bucket,
    look_up,
    lookup_result_schema,
)
from cardloom.operators.reshape import select_columns, union_all

# Session config: keys with fewer rows than this are never treated as heavy.
MIN_HEAVY_ROWS_SETTING = "spark.cardloom.minHeavyKeyRows"
DEFAULT_MIN_HEAVY_ROWS = 10_000
# Keys with more rows than this are heavy regardless of partition size.
MAX_LIGHT_ROWS = 1_000_000
# Maximum number of key hashes inlined in a query plan.
MAX_LISTED_KEYS = 10_000

_SAMPLED_ROWS_PER_HEAVY_KEY = 200
_MIN_FILES_FOR_COUNT = 64
_SALTS_PER_LIGHT_KEY = 4
_COMPRESSION_RATIO = 6
_FILTER_WORDS = 2**19

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HeavyKeys:
    """Heavy key values, stored as 64-bit hashes. A collision only causes a light key to be treated as heavy.

    ``overflowed`` is true if there are too many very large keys to list, so no key can be assumed light.
    ``salts`` holds the number of salt values to use in a join for each hash.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    overflowed: bool = False
    salts: tuple[int, ...] = ()

    @property
    def salt_count(self) -> str:
        """SQL expression for a key's salt count. On overflow, unlisted keys use the smallest listed count."""
        by_count = defaultdict(list)
        for key_hash, count in zip(self.hashes, self.salts, strict=True):
            by_count[count].append(key_hash)
        key = _key_hash(self.columns)
        cases = " ".join(
            f"WHEN {key} IN ({sql_literals(hashes)}) THEN {count}"
            for count, hashes in by_count.items()
        )
        return f"CASE {cases} ELSE {min(self.salts) if self.overflowed else 1} END"

    @property
    def condition(self) -> str:
        """SQL predicate that is true for rows with a listed key and false for all others."""
        return (
            f"{_key_hash(self.columns)} IN ({sql_literals(self.hashes)})"
            if self.hashes
            else "FALSE"
        )

    def route(self, df: DataFrame, light: Step, heavy: Step) -> DataFrame:
        """Apply ``light`` to rows with light keys and ``heavy`` to the rest, then union the results."""
        if self.overflowed:
            return heavy(df)
        if not self.hashes:
            return light(df)
        return light(df.filter(f"NOT ({self.condition})")).unionByName(
            heavy(df.filter(self.condition))
        )


def find_heavy_keys(
    df: DataFrame, columns: Sequence[str], min_rows: int = DEFAULT_MIN_HEAVY_ROWS
) -> HeavyKeys:
    """Find the key values that would fill more than half of an average shuffle partition.

    Keys with fewer than ``min_rows`` rows are never heavy. The session config overrides ``min_rows`` if set.
    """
    return find_all_heavy_keys([(df, columns)], min_rows)[0]


def find_all_heavy_keys(
    inputs: Sequence[tuple[DataFrame, Sequence[str]]],
    min_rows: int = DEFAULT_MIN_HEAVY_ROWS,
) -> list[HeavyKeys]:
    """Run ``find_heavy_keys`` for several DataFrames and keys in one job that reads only the key columns."""

    def sample_key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        # Counting a large table first allows a much smaller sample, because its heavy-key threshold is higher.
        row_count = df.count() if len(df.inputFiles()) > _MIN_FILES_FOR_COUNT else 0
        fraction = min(
            1.0,
            _SAMPLED_ROWS_PER_HEAVY_KEY
            / _heavy_key_threshold(df.sparkSession, min_rows, row_count),
        )
        return df.selectExpr(
            f"{_key_hash(columns)} AS hash", f"1 / {fraction}D AS rows"
        ).sample(fraction, seed=0)

    return _collect_heavy_keys(
        [(sample_key_counts(*pair), pair[1]) for pair in inputs], min_rows
    )


def find_heavy_keys_from_counts(
    counts: DataFrame, columns: Sequence[str], min_rows: int = DEFAULT_MIN_HEAVY_ROWS
) -> HeavyKeys:
    """Like ``find_heavy_keys``, but use the precomputed row counts in the ``count`` column."""
    return _collect_heavy_keys(
        [
            (
                counts.selectExpr(f"{_key_hash(columns)} AS hash", "count AS rows"),
                columns,
            )
        ],
        min_rows,
    )[0]


def _collect_heavy_keys(
    inputs: Sequence[tuple[DataFrame, Sequence[str]]], min_rows: int
) -> list[HeavyKeys]:
    spark = inputs[0][0].sparkSession

    def find_largest_keys(index: int, key_counts: DataFrame) -> DataFrame:
        totals = key_counts.rollup("hash").agg(F.sum("rows").alias("rows"))
        candidates = totals.filter(
            col("rows") >= _heavy_key_threshold(spark, min_rows, 0)
        )
        return (
            candidates.orderBy(desc("rows"))
            .limit(MAX_LISTED_KEYS + 1)
            .withColumn("place", lit(index))
        )

    candidate_rows = union_all(
        find_largest_keys(index, df) for index, (df, _) in enumerate(inputs)
    ).collect()
    results = []
    for index, (_, columns) in enumerate(inputs):
        key_counts = {
            row.hash: row.rows for row in candidate_rows if row.place == index
        }
        threshold = _heavy_key_threshold(spark, min_rows, key_counts.pop(None, 0))
        hashes = tuple(
            sorted(
                key_hash
                for key_hash, row_count in key_counts.items()
                if row_count >= threshold
            )
        )
        salts = tuple(
            2 ** math.ceil(math.log2(_SALTS_PER_LIGHT_KEY * key_counts[h] / threshold))
            for h in hashes
        )
        overflowed = (
            len(key_counts) >= MAX_LISTED_KEYS
            and min(key_counts.values()) > MAX_LIGHT_ROWS
        )
        results.append(HeavyKeys(tuple(columns), hashes, overflowed, salts))
    return results


def _heavy_key_threshold(spark: SparkSession, min_rows: int, all_rows: float) -> float:
    """Return the row count at which a key becomes heavy in a table with ``all_rows`` rows."""
    min_threshold = int(spark.conf.get(MIN_HEAVY_ROWS_SETTING, str(min_rows)))
    return max(
        min_threshold, min(all_rows / (2 * shuffle_partitions(spark)), MAX_LIGHT_ROWS)
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    heavy: HeavyKeys,
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one row per key, using ``heavy.columns`` as the join key.

    Heavy keys are salted by a hash of ``row_id``, with more salt values for larger keys, and only their lookup
    rows are replicated. No broadcast is forced: Spark chooses one when the lookup is small enough.
    """
    columns = [
        *facts.columns,
        *(name for name in lookup.columns if name not in heavy.columns),
    ]
    facts, lookup, join_keys = _salt_join_inputs(facts, lookup, heavy, row_id)
    return select_columns(facts.join(lookup, join_keys, how), columns)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``wanted`` without shuffling it. The result may include false positives.

    Use this to shrink a wide table before an exact join. The wanted keys go into a broadcast Bloom filter of bounded
    size, so more keys only raise the false positive rate.
    """
    word_index = f"pmod(shiftright({_key_hash([key])}, 6), {_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int({_key_hash([key])} & 63))"
    bloom_filter = wanted.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0"),
        "left_semi",
    )


@dataclass(frozen=True)
class PackedLookup:
    """A single-column left ``lookup_join`` that shuffles both sides as ``PackedRows`` into ``buckets`` buckets."""

    facts: DataFrame
    lookup: DataFrame
    heavy: HeavyKeys
    row_id: str
    buckets: int

    def rows(self) -> DataFrame:
        """Return the joined rows as a DataFrame."""
        return self._join(self.facts, PackedRows.apply)

    def parcels(self, keys: Sequence[str]) -> PackedRows:
        """Return the joined rows as ``PackedRows``, rebucketed by the fact columns ``keys`` for downstream steps."""
        return self._join(
            self.facts.withColumn(BUCKET, hash_bucket(keys, self.buckets)),
            PackedRows.relay,
        )

    def _join(self, facts: DataFrame, apply_func: Callable) -> DataFrame | PackedRows:
        (key,) = self.heavy.columns
        *inputs, join_keys = _salt_join_inputs(
            facts, self.lookup, self.heavy, self.row_id
        )
        packed_facts, packed_lookup = (
            PackedRows.by_key(df, join_keys, self.buckets) for df in inputs
        )

        def join_bucket(*tables: pa.Table) -> pa.Table:
            return look_up(
                key, *(table.drop_columns(join_keys[1:]) for table in tables)
            )

        return apply_func(
            packed_facts,
            join_bucket,
            lookup_result_schema(key, facts, self.lookup),
            packed_lookup,
        )


def _salt_join_inputs(
    facts: DataFrame, lookup: DataFrame, heavy: HeavyKeys, row_id: str
) -> tuple[DataFrame, DataFrame, list]:
    """Salt any heavy keys and return both join inputs along with the join keys."""
    join_keys = list(heavy.columns)
    if heavy.hashes:
        facts = facts.selectExpr(
            "*", f"int(pmod(xxhash64({quoted(row_id)}), {heavy.salt_count})) AS _salt"
        )
        lookup = lookup.selectExpr(
            "*", f"explode(sequence(0, {heavy.salt_count} - 1)) AS _salt"
        )
        join_keys.append("_salt")
    return facts, lookup, join_keys


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table in bytes; negative if broadcasting is disabled.

    Spark compares its threshold with compressed file sizes, and the data is several times larger once read.
    """
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return _COMPRESSION_RATIO * int(number) * 1024 ** " kmgtp".index(unit)


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"
