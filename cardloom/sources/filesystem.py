"""Directory listing and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this directory."""
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves the same way on every node."""
        return (
            self._files.makeQualified(self._hadoop_path(self.location))
            .toUri()
            .toASCIIString()
        )

    def is_folder(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._files.isDirectory(self._hadoop_path(self.location))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.location)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if it exists."""
        self._files.create(self._hadoop_path(self.path(name)), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the target exists."""
        target_path = self._hadoop_path(self.path(new_name))
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._hadoop_path(self.path(name)), target_path
        ):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically. Fails if it exists."""
        target_path = self._hadoop_path(self.path(name))
        if self._files.exists(target_path):
            raise FileExistsError(self.path(name))
        temp_path = self._hadoop_path(self.path(f"_draft-{uuid.uuid4().hex}"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode() + b"\n")
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"could not write {self.path(name)}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._hadoop_path(self.path(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        location = self.path(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path(location))
        self._files.deleteOnExit(self._hadoop_path(location))
        return location
