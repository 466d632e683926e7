"""Helpers for creating small DataFrames, selecting columns, unioning and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from cardloom.functions.numbers import finite_or_null, nan_as_null, number_array
from cardloom.functions.text import sql_literal, sql_literals, quoted

# Wide tables are unpivoted in chunks of columns. From about 90 columns the generated code is too long for the JVM
# to compile, and from 128 a task that keeps a sketch per column falls back to sort-based aggregation.
_MELT_WIDTH = 60


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. The optimiser knows its exact size and it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def numeric_columns(df: DataFrame, excluding: Iterable[str] = ()) -> list[str]:
    """Return the sorted names of the numeric and boolean columns, except those in ``excluding``."""
    names = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    }
    return sorted(names.difference(excluding))


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns, quoting each name so it is treated literally."""
    return df.selectExpr(*map(quoted, columns))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns with SQL expressions, keeping their order, and append new ones in one projection."""
    names = dict.fromkeys([*df.columns, *expressions])
    return df.selectExpr(
        *[
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in names
        ]
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return replace_columns(
        df, {name: nan_as_null(quoted(name)) for name in float_columns}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_frames(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union named DataFrames, prepending a ``source_column`` that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{sql_literal(name)} AS {quoted(source_column)}", "*")
        for name, df in dfs.items()
    )


def pad_groups(df: DataFrame, column: str, values: Iterable[int | str]) -> DataFrame:
    """Add an otherwise null row for each value, so that grouping by ``column`` includes all of them."""
    return union_all(
        [
            df,
            df.sparkSession.sql(f"SELECT explode(array({sql_literals(values)}))").toDF(
                column
            ),
        ]
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` (the column name) and ``value`` (a finite double or null).

    A very wide ``df`` is scanned once per chunk of columns, so it should be materialised first.
    """
    quoted_ids = [quoted(name) for name in id_columns]

    def melt_chunk(names: Sequence[str]) -> DataFrame:
        return df.selectExpr(
            *quoted_ids, f"posexplode({number_array(names)}) AS (_place, _number)"
        ).selectExpr(
            *quoted_ids,
            f"array({sql_literals(names)})[_place] AS feature",
            f"{finite_or_null('_number')} AS value",
        )

    return union_all(
        melt_chunk(columns[start : start + _MELT_WIDTH])
        for start in range(0, len(columns), _MELT_WIDTH)
    )


def melt_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of any type into ``column_name`` and ``value``.

    ``value`` is null for null inputs. Otherwise it is a struct with one field per data type, named after the
    type, with only the field for the source column's type set. This preserves native ordering and equality.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name in columns}

    def build_value(name: str) -> str:
        fields = ", ".join(
            f"{quoted(name) if dtype == dtypes[name] else f'CAST(NULL AS {dtype})'} AS {quoted(dtype)}"
            for dtype in sorted(set(dtypes.values()))
        )
        return f"IF({quoted(name)} IS NULL, NULL, struct({fields}))"

    structs = ", ".join(
        f"struct({sql_literal(name)} AS column_name, {build_value(name)} AS value)"
        for name in columns
    )
    return df.selectExpr(*map(quoted, id_columns), f"inline(array({structs}))")


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    times: str | None = None,
) -> DataFrame:
    """Count the ``rows`` with each non-null value of each column, in the ``melt_values`` format.

    ``times`` optionally names a column of row weights.
    """
    melted_df = melt_values(df, columns, [*by, times] if times else by).where(
        "value IS NOT NULL"
    )
    return melted_df.groupBy(*by, "column_name", "value").agg(
        (F.sum(times) if times else count("*")).alias("rows")
    )


def cast_values_to_string(melted_df: DataFrame) -> DataFrame:
    """Replace the ``value`` struct from ``melt_values`` with its populated field cast to string."""
    dtypes = melted_df.schema["value"].dataType.names
    cast_exprs = ", ".join(f"string(value.{quoted(dtype)})" for dtype in dtypes)
    return replace_columns(melted_df, {"value": f"coalesce({cast_exprs})"})
