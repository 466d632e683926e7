"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from cardloom.operators.reshape import select_columns, create_local_frame
from cardloom.sources.scratch import freeze


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str = "position",
    within: Sequence[str] = (),
) -> DataFrame:
    """Sort by the ``order_by`` expressions and add a 1-based row number.

    The rows are range-partitioned, sorted and checkpointed, which keeps the partitions stable if an
    executor is lost. Only per-partition row counts are collected. Numbering restarts for each value of
    ``within``; groups may be of any size, but their cardinality must be low (e.g. one per table column).
    """
    sort_key = [expr(expression) for expression in (*within, *order_by)]
    sorted_df = freeze(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    group_keys = ["_part", *within]
    stats_df = sorted_df.groupBy(*group_keys).agg(
        F.min("_serial").alias("_shift"), count("*").alias("_rows")
    )

    running_counts, offsets = Counter(), []
    for partition_id, *group, first_id, row_count in sorted(
        stats_df.collect(), key=lambda row: row["_shift"]
    ):
        offsets.append(
            (partition_id, *group, running_counts[tuple(group)] + 1 - first_id)
        )
        running_counts[tuple(group)] += row_count
    offsets = broadcast(
        create_local_frame(df.sparkSession, offsets, stats_df.drop("_rows").schema)
    )
    numbered_df = sorted_df.join(offsets, group_keys).withColumn(
        output_column, expr("_serial + _shift")
    )
    return select_columns(numbered_df, [*df.columns, output_column])


def slice_rows(
    df: DataFrame, row_id: str, slices: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Select rows by position, ordered by the unique ``row_id``, and add ``slice`` and ``position`` columns.

    Positions are 0-based, negative ones count from the end, and out-of-range ones are ignored. Only the
    ids are sorted; the few selected rows are then fetched with a broadcast join on the id.
    """
    ids_df = number_rows(df.select(row_id), [row_id]).withColumn(
        "position", col("position") - 1
    )
    row_count = ids_df.count()
    requested = [
        (name, pos + row_count if pos < 0 else pos)
        for name, positions in slices.items()
        for pos in positions
    ]
    requested = create_local_frame(
        df.sparkSession, requested, "slice string, position bigint"
    )
    selected_ids_df = ids_df.join(broadcast(requested), "position")
    return select_columns(
        df.join(broadcast(selected_ids_df), row_id), ["slice", "position", *df.columns]
    )
