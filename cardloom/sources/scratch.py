"""Materialize intermediate results so that they survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``, which is optional only in local mode.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping
from functools import partial
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cardloom.operators.tasks import run_concurrently, short_rows
from cardloom.sources.filesystem import Folder

_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}

_scratch_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, configuring it for ``DataFrame.checkpoint`` if needed."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardloom-"))
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(location)
    return location or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is cleaned up when the Spark application exits."""
    sc = spark.sparkContext
    if sc not in _scratch_folders:
        _scratch_folders[sc] = Folder(
            spark, ensure_checkpoint_dir(spark)
        ).new_temporary_folder("cardloom")
    return f"{_scratch_folders[sc]}/{uuid.uuid4().hex}"


def store(
    frame: DataFrame, location: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``frame`` as Parquet in a new directory (a scratch path by default) and read it back.

    Jobs call this before making several passes over a result, so it is computed once and each pass reads
    only the columns it needs.
    """
    spark = frame.sparkSession
    location = str(location or new_scratch_path(spark))
    frame.write.parquet(location, mode="errorifexists", compression=compression)
    return spark.read.schema(frame.schema).parquet(location)


def store_numbers(frame: DataFrame, location: str | None = None) -> DataFrame:
    """Like ``store``, but tuned for wide numeric data.

    Disables Parquet dictionary encoding and statistics, which are slow to build and give no benefit here.
    """
    spark = frame.sparkSession
    location = str(location or new_scratch_path(spark))
    with short_rows(spark):
        frame.write.options(**_PLAIN_PARQUET_OPTIONS).parquet(
            location, mode="errorifexists", compression="zstd"
        )
    return spark.read.schema(frame.schema).parquet(location)


def materialize_all(
    dfs: Mapping[str, DataFrame],
    folder: Folder | None = None,
    compression: str | None = None,
) -> dict[str, DataFrame]:
    """Materialize DataFrames concurrently with ``store``, each under its name in ``folder`` if one is given."""
    spark = next(iter(dfs.values())).sparkSession
    write_tasks = [
        partial(store, df, folder and folder.path(name), compression)
        for name, df in dfs.items()
    ]
    return dict(zip(dfs, run_concurrently(spark, write_tasks)))


def freeze(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``. Unlike ``store``, this preserves partitioning and row order within partitions."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
