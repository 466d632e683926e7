"""Near-duplicate detection with SimHash and a Gray-order hierarchical index.

Fingerprints are deduplicated, then assigned to buckets (``cell``) so that any two within the Hamming distance share
a bucket: if the bits are split into distance + 1 parts, the two must agree on at least one part. A bucket that is too
large for a task is split again in the same way, on the bits that still vary within it. Tasks index their buckets, run
an exact search and emit only a spanning forest of the edges, whose connected components are then computed in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from cardloom.llm.arrays import lengths_to_offsets, chunk_by_size
from cardloom.llm.components import find_connected_components
from cardloom.llm.documents import (
    ascii_lower,
    left_join_skewed,
    bind_value,
    document_key,
    extract_matches,
    packed,
    flatten_row,
)
from cardloom.llm.gray_index import GrayIndex
from cardloom.operators.reshape import union_all
from cardloom.operators.skew import shuffle_partitions
from cardloom.operators.tasks import Batches, map_batches, register_pickle_by_value
from cardloom.sources.scratch import store

# Maximum number of fingerprints per bucket, and roughly how many one task indexes at a time.
MAX_CELL_ROWS = 500_000

_SHINGLES_PER_BATCH = 1 << 15
_FINGERPRINT_SCHEMA = "key struct<doc_id: bigint, digest: bigint>, fingerprint bigint"


@dataclass(frozen=True)
class SimHashSettings:
    """The number of words per shingle and the maximum Hamming distance between near-duplicate fingerprints."""

    shingle_words: int = 3
    max_distance: int = 3


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, after ASCII lowercasing.
    A text shorter than a shingle forms a single shingle. Null and blank texts have fingerprint 0, which is matched
    like any other. Duplicate rows each produce a result. ``component_id`` is null only if all ids in the group are.
    Long texts are not truncated, other columns are ignored, and an empty DataFrame gives an empty result.
    """
    grouped = _assign_duplicate_groups(docs, settings)
    labelled = left_join_skewed(
        grouped, _select_representatives(grouped), ["root"], "serial"
    )
    return labelled.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row of ``docs`` per group of ``near_duplicate_groups``: the one with the smallest id.

    Ties are broken by the smaller text hash. If both are equal, an arbitrary row is kept with all its columns.
    """
    representatives = _select_representatives(
        _assign_duplicate_groups(docs, settings)
    ).select(col("keeper").alias("key"))
    return flatten_row(
        packed(docs, key=document_key())
        .dropDuplicates(["key"])
        .join(representatives, "key")
    )


def _assign_duplicate_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each document's ``key`` and ``fingerprint``, with the ``root`` fingerprint of its group."""
    fingerprints = store(
        _compute_fingerprints(docs, settings.shingle_words).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    roots = fingerprint_roots(fingerprints.select("fingerprint"), settings.max_distance)
    grouped = left_join_skewed(fingerprints, roots, ["fingerprint"], "serial")
    return store(grouped.withColumn("root", coalesce("root", "fingerprint")))


def _select_representatives(grouped: DataFrame) -> DataFrame:
    return grouped.groupBy("root").agg(
        expr("min_by(key, struct(key.doc_id IS NULL, key)) AS keeper")
    )


def _compute_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    def hash_shingles(words: Column) -> Column:
        last_start = greatest(size(words) - width + 1, lit(1))
        starts = when(size(words) > 0, sequence(lit(1), last_start)).otherwise(array())
        return transform(
            starts, lambda start: xxhash64(concat_ws(" ", F.slice(words, start, width)))
        )

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_by_size(
                batch["hashes"].value_lengths().to_numpy(), _SHINGLES_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk],
                        "fingerprint": _majority_bits(batch["hashes"][chunk]),
                    }
                )

    hashes = bind_value(extract_matches(ascii_lower("text")), hash_shingles)
    return map_batches(
        docs.select(document_key().alias("key"), hashes.alias("hashes")),
        fingerprint_batches,
        _FINGERPRINT_SCHEMA,
    )


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """For each list, return the bits that are set in over half of its values."""
    counts = hashes.value_lengths().to_numpy()
    byte_planes = np.ascontiguousarray(
        hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    )
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    bit_counts = np.zeros((len(counts), 8, 8), np.int64)
    for bit in range(8):
        bit_counts[counts > 0, :, bit] = np.add.reduceat(
            byte_planes >> bit & 1, starts, axis=1, dtype=np.int32
        ).T
    return np.packbits(2 * bit_counts > counts[:, None, None], bitorder="little").view(
        np.int64
    )


def fingerprint_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to ``root``, the smallest in its connected component. Roots themselves are omitted."""
    members = _assign_candidate_buckets(
        store(fingerprints.distinct()), max_distance + 1
    )
    num_tasks = max(
        shuffle_partitions(fingerprints.sparkSession),
        members.count() // MAX_CELL_ROWS + 1,
    )

    def build_spanning_forest(buckets: pa.Table) -> pa.Table:
        index = GrayIndex(
            buckets["cell"].to_numpy(),
            buckets["fingerprint"].to_numpy().view(np.uint64),
        )
        nodes = index.leaves.view(np.int64)
        endpoints = np.stack((nodes, nodes[index.groups(max_distance)]))
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.table(
            {"node": endpoints.max(axis=0), "parent": endpoints.min(axis=0)}
        )

    register_pickle_by_value()
    task_groups = members.withColumn("task", pmod("cell", lit(num_tasks))).groupBy(
        "task"
    )
    edges = task_groups.applyInArrow(
        build_spanning_forest, "node bigint, parent bigint"
    )
    return find_connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_candidate_buckets(fingerprints: DataFrame, parts: int) -> DataFrame:
    """Return (``cell``, ``fingerprint``) rows. Fingerprints that differ in fewer than ``parts`` bits share a bucket."""
    finished = []
    root_bucket = _add_masks(
        fingerprints.sparkSession.sql("SELECT 0L AS cell, -1L AS varying"), parts
    ).first()
    pending = fingerprints.withColumns(
        {"cell": lit(root_bucket.cell), "masks": lit(root_bucket.masks)}
    )
    while True:
        members = pending.selectExpr(
            "fingerprint", "cell", "explode(masks) AS mask"
        ).selectExpr("xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint")
        bucket_stats = members.groupBy("cell").agg(
            count("*").alias("rows"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        # With more than 2^parts distinct fingerprints, there is at least one varying bit for every part.
        oversized = store(
            _add_masks(
                bucket_stats.filter(col("rows") > max(MAX_CELL_ROWS, 2**parts)), parts
            )
        )
        if oversized.isEmpty():
            return union_all([*finished, members])
        with_masks = store(
            left_join_skewed(members, oversized, ["cell"], "fingerprint")
        )
        finished.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = with_masks.filter("masks IS NOT NULL")


def _add_masks(buckets: DataFrame, parts: int) -> DataFrame:
    """Distribute each bucket's ``varying`` bits round-robin over ``parts`` bitmasks, returned as ``masks``."""
    part_index = f"bit_count(varying & ~shiftleft(-1L, bit)) % {parts}"
    mask = f"aggregate(sequence(0, 63), 0L, (mask, bit) -> mask | IF({part_index} = part, varying & shiftleft(1L, bit), 0L))"
    return buckets.selectExpr(
        "cell", f"transform(sequence(0, {parts - 1}), part -> {mask}) AS masks"
    )
