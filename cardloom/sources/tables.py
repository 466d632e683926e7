"""Read the input tables in a data directory, each stored as ``NAME.parquet`` (a file or a directory of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators.reshape import stack_frames
from cardloom.sources.schemas import PURCHASE_SOURCES, RAW_TABLES, TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def table_locations(data_dir: str) -> dict[str, str]:
    """Return the paths of the card, purchase and merchant tables, keyed by table name."""
    return {table_name: table_path(data_dir, table_name) for table_name in RAW_TABLES}


def read_table_at(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``location`` using the declared schema of ``table_name``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(str(location))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_table_at(spark, table_path(data_dir, table_name), table_name)


def read_purchase_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both purchase tables, keyed by 'historical' and 'new'."""
    return {
        source: read_table(spark, data_dir, table_name)
        for source, table_name in PURCHASE_SOURCES.items()
    }


def read_all_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both purchase tables, labelled by a ``source`` column."""
    return stack_frames(read_purchase_sources(spark, data_dir), "source")


def read_all_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of train and test cards, labelled by a ``dataset`` column. Test cards have a null target."""
    card_dfs = {
        dataset: read_table(spark, data_dir, f"{dataset}_cards")
        for dataset in ("train", "test")
    }
    return stack_frames(card_dfs, "dataset")
