"""Versioned tables with atomic, idempotent overwrites, appends and upserts.

Each write goes to a new numbered subdirectory and is committed by creating a marker file, so readers never
see a partial write. Each write has a label, such as a batch ID; retrying a committed label is a no-op.
Superseded versions are left to the table owner's retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from cardloom.functions.text import quoted
from cardloom.operators.reshape import create_local_frame
from cardloom.sources.filesystem import Folder

_COMMIT_MARKER = "_FINISHED"
_NUMBER_DIGITS = 8
_NUMBER_GLOB = "[0-9]" * _NUMBER_DIGITS
_SNAPSHOT = "snapshot"


class VersionDirectories:
    """The numbered version directories of a table."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Folder(spark, location)

    def finished(self, label: str = "*") -> list[str]:
        """Return the paths of committed versions matching ``label``, oldest first."""
        markers = self.folder.matching(f"{_NUMBER_GLOB}-{label}/{_COMMIT_MARKER}")
        return [
            self.folder.path(marker.removesuffix(f"/{_COMMIT_MARKER}"))
            for marker in markers
        ]

    def labels(self) -> list[str]:
        """Return the labels of committed versions, oldest first."""
        return [path.rpartition("/")[2].partition("-")[2] for path in self.finished()]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        paths = self.finished()
        if not paths:
            raise FileNotFoundError(f"no finished version under {self.folder.location}")
        return paths[-1]

    def next_number(self) -> int:
        """Return the next version number, higher than any committed or uncommitted version."""
        dir_names = self.folder.matching(f"{_NUMBER_GLOB}-*")
        return int(dir_names[-1][:_NUMBER_DIGITS]) + 1 if dir_names else 1

    def publish(self, label: str, write: Callable[[str], None]) -> str:
        """Call ``write`` with a new version's path, commit the version and return the path."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        dir_name = f"{self.next_number():0{_NUMBER_DIGITS}d}-{label}"
        write(self.folder.path(dir_name))
        self.folder.touch(f"{dir_name}/{_COMMIT_MARKER}")
        return self.folder.path(dir_name)


def _read_versions(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*paths) if paths else create_local_frame(spark, [], schema)


class AppendTable:
    """An append-only Parquet table in which each labelled batch is committed exactly once."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.versions = VersionDirectories(spark, location)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless a batch with this label has already been committed."""
        if not self.versions.finished(label):
            self.versions.publish(label, df.write.parquet)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return _read_versions(self.spark, self.versions.finished(), self.schema)


class KeyedTable:
    """A merge-on-read Parquet table with one row per key. An upsert writes only the changed rows.

    Reads return the latest row for each key. Once there are more than ``max_versions`` live versions, the
    table is compacted into a snapshot, which bounds the number of rows scanned per key.

    ``part`` is an integer partition expression that must have the same value for all versions of a row.
    Rows are partitioned by it on disk, which allows partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: str,
        max_versions: int = 16,
        part: str = "",
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self.part = part
        self.max_versions = max_versions
        self.versions = VersionDirectories(spark, location)

    def has(self, label: str) -> bool:
        """Return whether the upsert with this label has been committed."""
        return bool(self.versions.finished(f"upsert-{label}"))

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have one row per key, unless this label has already been committed."""
        if self.has(label):
            return
        self._publish(df, f"upsert-{label}")
        if len(self._live_versions()) > self.max_versions:
            self._publish(self.read(), _SNAPSHOT)

    def read(
        self, restrict: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key. ``restrict`` filters out entire keys before versions are merged.

        The base version holds most of the rows and is not shuffled as long as the changed keys are small
        enough for Spark to broadcast.
        """
        paths = self._live_versions()
        base_df = restrict(self._scan(paths[:1])).drop("_version")
        if len(paths) < 2:
            return base_df
        changes_df = restrict(self._scan(paths[1:]))
        version_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_version"))
        )
        latest_df = (
            changes_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_version", "_age")
        )
        return latest_df.unionByName(
            base_df.join(changes_df.select(self.key), self.key, "left_anti")
        )

    def read_all_versions(self) -> DataFrame:
        """Read the current rows and those superseded since the last snapshot. Requires no shuffle."""
        return self._scan(self._live_versions())

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Like ``read_all_versions``, but for the given partitions. Files in others are never listed or opened."""
        partition_dirs = {f"part={partition}" for partition in partitions}
        version_folders = [Folder(self.spark, path) for path in self._live_versions()]
        return self._scan(
            [
                folder.path(name)
                for folder in version_folders
                for name in folder.matching("part=*")
                if name in partition_dirs
            ]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return _read_versions(
            self.spark,
            paths,
            StructType([*self.schema, StructField("_version", LongType())]),
        )

    def _live_versions(self) -> list[str]:
        latest_snapshot = max(self.versions.finished(_SNAPSHOT), default="")
        return [path for path in self.versions.finished() if path >= latest_snapshot]

    def _publish(self, df: DataFrame, label: str) -> None:
        versioned_df = df.withColumn(
            "_version", lit(self.versions.next_number()).cast("bigint")
        )
        writer = versioned_df.write
        if self.part:
            partitioned_df = versioned_df.selectExpr("*", f"{self.part} AS part")
            writer = partitioned_df.hint("rebalance", "part").write.partitionBy("part")
        self.versions.publish(label, writer.parquet)


class CountTable(KeyedTable):
    """A table of distinct rows with their counts in ``rows``. Upserts increment counts without reading old ones.

    ``read_all_versions`` returns partial counts, one per upsert since the last snapshot.
    """

    def read(
        self, restrict: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the total count for each distinct row that passes the ``restrict`` filter."""
        group_columns = [quoted(name) for name in self.schema.names if name != "rows"]
        return (
            restrict(self.read_all_versions())
            .groupBy(*group_columns)
            .agg(F.sum("rows").alias("rows"))
        )
