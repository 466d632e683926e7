"""Ordinal encoding of categorical columns using a fitted vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.functions.text import sql_literals, quoted
from cardloom.operators.numbering import number_rows
from cardloom.operators.reshape import count_values, replace_columns
from cardloom.operators.skew import find_heavy_keys, lookup_join
from cardloom.sources.filesystem import Folder

# Maximum number of values, across all columns, to collect and inline in query plans. The rest use lookup tables.
MAX_LISTED_VALUES = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of integer, boolean or string columns.

    A value's code is its 1-based index in ascending order. Null and unseen values are encoded as 0.

    Attributes:
        sizes: The cardinality of each column.
        lists: The sorted values of each low-cardinality column.
        tables: A lookup DataFrame mapping values to ``_code`` for each high-cardinality column.
    """

    sizes: dict[str, int]
    lists: dict[str, list]
    tables: dict[str, DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Fit on ``df``. If there are too many values to collect, the highest-cardinality columns use lookup tables."""
        distinct_df = count_values(df, columns).drop("rows")
        collected_rows = distinct_df.limit(MAX_LISTED_VALUES + 1).collect()
        table_sizes = {}
        if len(collected_rows) > MAX_LISTED_VALUES:
            sizes = dict(distinct_df.groupBy("column_name").count().collect())
            while sum(sizes.values()) > MAX_LISTED_VALUES:
                name = max(sorted(sizes), key=sizes.get)
                table_sizes[name] = sizes.pop(name)
            collected_rows = distinct_df.filter(
                ~col("column_name").isin(*table_sizes)
            ).collect()

        dtypes = dict(df.dtypes)
        lists = {
            name: sorted(
                row.value[dtypes[name]]
                for row in collected_rows
                if row.column_name == name
            )
            for name in columns
            if name not in table_sizes
        }
        tables = {
            name: number_rows(
                df.select(name).dropna().distinct(), [quoted(name)], "_code"
            )
            for name in table_sizes
        }
        return cls(
            {name: table_sizes.get(name) or len(lists[name]) for name in columns},
            lists,
            tables,
        )

    def encode(self, df: DataFrame, row_id: str) -> DataFrame:
        """Replace each column's values with integer codes. ``row_id`` is used to salt skewed join keys."""
        for name, lookup_df in self.tables.items():
            df = lookup_join(df, lookup_df, find_heavy_keys(df, [name]), row_id)
            df = replace_columns(df, {name: "int(coalesce(_code, 0))"}).drop("_code")
        code_exprs = {
            name: (
                f"int(coalesce(array_position(array({sql_literals(values)}), {quoted(name)}), 0))"
                if values
                else "0"
            )
            for name, values in self.lists.items()
        }
        return replace_columns(df, code_exprs)

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the vocabulary to a new folder."""
        folder = Folder(spark, location)
        for name, lookup_df in self.tables.items():
            lookup_df.write.parquet(folder.path(name))
        folder.write_json("values.json", {"sizes": self.sizes, "lists": self.lists})

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Vocabulary:
        """Load a vocabulary written by ``save``."""
        folder = Folder(spark, location)
        metadata = folder.read_json("values.json")
        table_columns = [
            name for name in metadata["sizes"] if name not in metadata["lists"]
        ]
        return cls(
            **metadata,
            tables={
                name: spark.read.parquet(folder.path(name)) for name in table_columns
            },
        )
