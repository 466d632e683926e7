"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from cardloom.llm.jobs import stratified_shards
from cardloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)

SOURCE_COUNTS = {"hot": 1_201, "medium": 500, None: 77, "tiny": 3}
ROWS = [
    (doc_id, "text", source)
    for doc_id, source in enumerate(Counter(SOURCE_COUNTS).elements())
]


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(slots_by_shard[shard]) for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }


def test_each_shard_and_its_first_half_preserve_source_distribution(
    spark, no_coalescing, as_if_large
):
    rows = assign_shards(documents(spark, ROWS), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    for shard in range(7):
        for slot_limit in (len(ROWS), 127):
            counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < slot_limit
            )
            assert all(
                abs(counts[source] - size * counts.total() / len(ROWS)) < 3
                for source, size in SOURCE_COUNTS.items()
            )


def test_assignment_depends_only_on_rows_and_seed(spark, configure):
    baseline = collect_row_counts(assign_shards(documents(spark, ROWS), 7))
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "9")
    assert (
        collect_row_counts(assign_shards(documents(spark, reversed(ROWS), 5), 7))
        == baseline
    )
    assert (
        collect_row_counts(assign_shards(documents(spark, ROWS), 7, seed=1)) & baseline
    ).total() < 20


@pytest.mark.parametrize("shards", [4, 100])
def test_preserves_edge_case_rows_and_columns(spark, as_if_large, shards):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_documents() + [(9, "same", "a")] * 20)
    )
    sharded_df = assign_shards(
        docs.withColumn("tags", create_map(lit("a"), lit(1))), shards
    )
    assert_balanced_and_contiguous(sharded_df.collect(), shards)
    assert collect_row_counts(
        sharded_df.drop("shard", "slot", "tags")
    ) == collect_row_counts(docs.drop("shard"))


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_written_shards_are_sorted_by_slot(spark, tmp_path, no_coalescing):
    write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 3)
    for shard, size in enumerate([594, 594, 593]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_job_reports_text_size_and_checksum(spark, tmp_path):
    documents(spark, [(1, "é", "a"), (2, None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_row_counts(
        stratified_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "slot",
        "grown_shard",
    )
    assert result == Counter(
        [(1, 10, 0x0E048D3E, "rows", 0, None), (2, 8, 0, "rows", 0, None)]
    )
