"""The output directory for a job's tables and metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import new_scratch_path, store, materialize_all

log = logging.getLogger("cardloom")


class Output(Folder):
    """A job's output directory, defaulting to a scratch path. Existing outputs are never overwritten."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location or new_scratch_path(spark))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads from it."""
        return store(df, self.path(name))

    def tables(
        self, dfs: Mapping[str, DataFrame], compression: str | None = None
    ) -> dict[str, DataFrame]:
        """Write several Parquet tables concurrently and return DataFrames that read from them."""
        return materialize_all(dfs, self, compression)

    def report(self, name: str, metrics: Any) -> None:
        """Log summary metrics and save them as ``NAME.json``."""
        log.info("%s: %s", name, json.dumps(metrics))
        self.write_json(f"{name}.json", metrics)
