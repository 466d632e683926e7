"""Read and write CSV files with headers: lossless round-trip exports and raw reads with line numbers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from cardloom.functions.numbers import nan_as_null
from cardloom.functions.text import quoted
from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import store

# RFC 4180 quoting with no whitespace trimming. Setting the line separator explicitly stops Spark from
# normalizing line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_EXPORT_MARKER = "_EXPORT"


def write_csv(df: DataFrame, location: str, compression: str = "none") -> None:
    """Write CSV files with headers to a new directory. Nulls, NaNs and empty strings become empty fields."""
    cell_exprs = [
        f"{_build_cell_expr(quoted(name), dtype)} AS {quoted(name)}"
        for name, dtype in df.dtypes
    ]
    df.selectExpr(*cell_exprs).write.options(**_CSV_OPTIONS).csv(
        str(location), compression=compression
    )


def replace_csv(
    df: DataFrame, folder: Folder, name: str, compression: str = "none"
) -> None:
    """Export to ``name`` under ``folder``, replacing any previous export only after the write completes.

    The previous export is moved to ``_superseded``, which readers ignore. Raises ``FileExistsError`` if the
    target exists and is not an export.
    """
    if folder.matching(name) and not folder.matching(f"{name}/{_EXPORT_MARKER}"):
        raise FileExistsError(
            f"{folder.path(name)} exists and is not an earlier export"
        )
    export_id = f"{name}-{uuid.uuid4().hex}"
    write_csv(df, folder.path(f"_{export_id}"), compression)
    folder.touch(f"_{export_id}/{_EXPORT_MARKER}")
    if folder.matching(name):
        folder.rename(name, f"_superseded/{export_id}")
    folder.rename(f"_{export_id}", name)


def _build_cell_expr(column: str, dtype: str) -> str:
    if dtype == "string":
        return f"nullif({column}, '')"
    return nan_as_null(column) if dtype in ("float", "double") else column


def read_csv(
    spark: SparkSession,
    location: str,
    schema: str | StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with headers, failing if a header or value does not match ``schema``.

    Without a schema, types are inferred in an extra pass. ``line_breaks`` allows multiline fields, so each file
    is read by a single task; this suits ``write_csv`` output, which has one file per partition. Disable it to
    let Spark split large files.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(location), schema=schema, inferSchema=schema is None)


def read_header(spark: SparkSession, location: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**_CSV_OPTIONS).csv(str(location)).columns


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel blocks. A line's number is its position within its block plus the line
    count of the file's preceding blocks, which avoids sorting a file or processing it in a single task.
    """
    block_keys = ["file_name", "_block"]
    lines_df = store(
        spark.read.text(str(location)).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS _block",
            "monotonically_increasing_id() AS _serial",
            "value AS line_text",
        )
    )
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("_lines"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_block")
    )
    # Materialize the offsets so Spark knows their size and can choose a join that avoids shuffling the text.
    offsets_df = store(
        block_stats_df.select(
            *block_keys, (running_count - col("_last")).alias("_shift")
        )
    )
    return lines_df.join(offsets_df, block_keys).selectExpr(
        "file_name", "_serial + _shift AS line_no", "line_text"
    )
