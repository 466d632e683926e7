"""Tests for scratch space, output directories and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cardloom.operators.reshape import create_local_frame
from cardloom.plans.preparation.purchases import transactions_in_time_order
from cardloom.sources.outputs import Output
from cardloom.sources.scratch import new_scratch_path, ensure_checkpoint_dir
from cardloom.sources.versioned import AppendTable, KeyedTable, VersionDirectories


def pairs(spark, **values):
    return create_local_frame(spark, values.items(), "key string, value int")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    assert Path(new_scratch_path(spark).removeprefix("file:")).is_relative_to(
        checkpoint_dir
    )
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_outputs_are_never_overwritten(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.table("rows", pairs(spark, a=1))
    output.report("figures", {"é": [1.5, None]})
    with pytest.raises(AnalysisException, match="already exists"):
        output.table("rows", pairs(spark, a=2))
    with pytest.raises(FileExistsError):
        output.report("figures", {})
    assert output.read_json("figures.json") == {"é": [1.5, None]}


def test_uncommitted_version_is_never_read(spark, tmp_path):
    def write_and_fail(location):
        pairs(spark, lost=0).write.parquet(location)
        raise InterruptedError

    table = AppendTable(spark, str(tmp_path), pairs(spark).schema)
    with pytest.raises(InterruptedError):
        table.versions.publish("first", write_and_fail)
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        table.versions.latest()

    for _ in range(2):
        table.append(pairs(spark, a=1), "first")
    assert table.read().collect() == [("a", 1)]


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        VersionDirectories(spark, str(tmp_path)).publish("../elsewhere", print)


def test_upserts_keep_latest_row_across_snapshots_and_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), pairs(spark).schema, "key", max_versions=2)
    expected = {}
    for label, changes in enumerate(
        [{"a": 1, "b": 1}, {"b": 2}, {"c": 3}, {}, {"a": None}, {"b": 6}]
    ):
        table.upsert(pairs(spark, **changes), str(label))
        table.upsert(pairs(spark, a=99), "0")
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.read_all_versions().filter("key = 'b'").count() <= 2


def test_transactions_are_sorted_by_time_across_output_files(
    spark, awkward_dir, tmp_path, no_coalescing
):
    row_count = transactions_in_time_order(spark, awkward_dir, str(tmp_path)).count()
    files = sorted(tmp_path.glob("historical/*.parquet"))
    assert len(files) > 1
    assert [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ] == [*range(1, row_count + 1)]
