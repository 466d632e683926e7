"""Pipeline that turns raw documents into training shards: clean, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but the last
preserve their input columns. See the operators in ``cardloom.llm`` for how nulls, empty texts, duplicate rows
and extra columns are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardloom.llm.decontamination import drop_contaminated
from cardloom.llm.jobs import (
    MAX_EPOCHS,
    MIX_SIZE_FACTOR,
    SHARDS,
    WEIGHT_CYCLE,
    read_corpus_table,
)
from cardloom.llm.mixing import assign_cyclic_weights, mix_documents
from cardloom.llm.quality_rules import clean_documents
from cardloom.llm.sharding import assign_shards, sort_by_shard
from cardloom.llm.simhash import drop_near_duplicates
from cardloom.sources.outputs import Output


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines and documents, including null and empty texts. Recompute ``n_chars`` if present."""
    cleaned = clean_documents(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights. Copies keep the original ID."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), MIX_SIZE_FACTOR, MAX_EPOCHS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns and sort by them."""
    return sort_by_shard(assign_shards(docs, SHARDS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage name for the next to read."""
    output_folder = Output(spark, output)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = output_folder.table(name, stage(spark, docs, sf_dir))
    return docs
