"""Read input tables as file streams and process them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators.skew import Step
from cardloom.sources.filesystem import Folder, escape_glob
from cardloom.sources.outputs import Output
from cardloom.sources.schemas import TABLE_SCHEMAS, to_ddl
from cardloom.sources.scratch import new_scratch_path
from cardloom.sources.tables import table_path
from cardloom.sources.versioned import KeyedTable

# Session config key for the maximum input bytes per micro-batch. A batch always includes at least one file.
BATCH_BYTES_SETTING = "spark.cardloom.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2**40


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    )
    location = table_path(data_dir, table_name)
    if Folder(spark, location).is_folder():
        return reader.parquet(location)
    # The file stream source rejects a path to a single file, so use a glob that matches only that file.
    return reader.parquet(f"{escape_glob(location[:-1])}[{location[-1]}]")


def run_stream(
    stream_df: DataFrame,
    output: Output,
    process_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of all available input, with a label that is stable on replay."""
    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", output.path("checkpoint"))
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialize_batch(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Write a micro-batch to scratch storage and read it back in ``spark``.

    This is needed because adaptive query execution is disabled in the stream's own session.
    """
    location = new_scratch_path(spark)
    batch_df.write.parquet(location)
    return spark.read.schema(batch_df.schema).parquet(location)


def upsert_aggregates(
    aggregates_df: DataFrame,
    output: Output,
    table: KeyedTable,
    transform: Step = lambda df: df,
) -> None:
    """Run a streaming aggregation, applying ``transform`` to each micro-batch's updated groups and upserting them.

    Spark commits a batch's state as its rows are evaluated, so ``transform`` must evaluate them exactly once,
    and a replayed batch must be evaluated even if its result is already in the table.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(batch_df), label)

    run_stream(aggregates_df, output, upsert_batch, "update")
