"""Sharding by proportional stratified interleaving, using only DataFrame operations.

Rows are randomly permuted within their source and sorted by fractional rank, which spreads every source evenly over
one global order. Any contiguous range, and so every shard and every shard prefix, has the corpus's source mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cardloom.functions.text import quoted
from cardloom.llm.documents import packed, flatten_row
from cardloom.operators.sampling import repeat_rows
from cardloom.operators.skew import (
    find_heavy_keys_from_counts,
    lookup_join,
    shuffle_partitions,
)
from cardloom.sources.scratch import store

_BUCKETS_PER_PARTITION = 8


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's gapless position in its shard. Requires a ``source`` column.

    Shard sizes differ by at most one row. Only compact keys are ranked; the full rows are shuffled once.
    The result depends on the rows and the seed, not on input order or partitioning.

    Null is treated as a regular source. Each row counts once, even if its text is null, empty or very long, and its
    other columns are passed through. Duplicate rows are all kept and assigned independently; rank ties are broken by
    source and id. With fewer rows than shards some shards are empty, and an empty DataFrame leaves them all empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_rows = packed(docs, key=_row_key(docs))
    key_counts = store(keyed_rows.groupBy("key").count())
    randomized = repeat_rows(key_counts, "count").select(
        "key",
        "copy_no",
        struct("key.source").alias("origin"),
        _uniform_hash(seed, "key", "copy_no").alias("fraction"),
    )
    source_ranks = _add_ranks(randomized, ["origin"])
    # Give each source its own offset; otherwise all tiny sources would end up in the middle shard.
    fractional_rank = (col("rank") + _uniform_hash(seed, "origin")) / col("total")
    global_ranks = _add_ranks(
        store(source_ranks.select("key", "copy_no", fractional_rank.alias("fraction"))),
        [],
    )
    assignments = global_ranks.withColumn(
        "shard", expr(f"int(rank * {num_shards} DIV total)")
    ).selectExpr(
        "key",
        "shard",
        f"rank - (shard * total + {num_shards - 1}) DIV {num_shards} AS slot",
    )
    sharded = lookup_join(
        assignments,
        keyed_rows.dropDuplicates(["key"]),
        find_heavy_keys_from_counts(key_counts, ["key"]),
        "slot",
        "inner",
    )
    return flatten_row(sharded, shard=col("shard"), slot=col("slot"))


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """Range-partition and sort by shard and slot. A large shard spans several partitions, and so several files."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields ascending slots."""
    sort_by_shard(assign_shards(docs, num_shards, seed)).write.partitionBy(
        "shard"
    ).parquet(path)


def _row_key(docs: DataFrame) -> Column:
    """Build a join key that is equal for identical rows. Its type matches the stored key, so joins need no cast."""
    columns = [col(quoted(name)) for name in docs.columns]
    hash_inputs = [
        part for column in columns for part in (column.isNull(), column.cast("string"))
    ]
    key = struct("source", "doc_id", xxhash64(*hash_inputs))
    return key.cast("struct<source: string, doc_id: bigint, digest: bigint>")


def _uniform_hash(seed: int, *columns: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def _add_ranks(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based ``rank`` ordered by ``fraction`` and the ``total`` row count, both per group.

    Fractions are uniform between 0 and 1, so equal-width buckets spread a group of any size across all tasks.
    Only the bucket counts, a fixed number per group, are shuffled to a single partition.
    """
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("band", floor(col("fraction") * num_buckets))
    bucket_cols = [*group_cols, "band"]
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("count").over(group_window.orderBy("band")) - col("count")
    total = F.sum("count").over(group_window)
    bucket_offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, preceding_rows.alias("rank"), total.alias("total"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("fraction", "key", "copy_no")
    )
    return bucketed.join(bucket_offsets, bucket_cols).withColumn(
        "rank", col("rank") + row_number - 1
    )
