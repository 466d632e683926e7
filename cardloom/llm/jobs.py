"""Jobs that run each operator with its production settings on the full tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Every job returns one summary row per document or page.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from cardloom.llm.decontamination import contamination_report
from cardloom.llm.documents import covered_length, encode_utf8
from cardloom.llm.mixing import assign_cyclic_weights, plan_mix
from cardloom.llm.personal_data import replace_personal_data
from cardloom.llm.quality_classifier import fit_quality_model
from cardloom.llm.quality_rules import evaluate_documents
from cardloom.llm.repeated_spans import remove_repeated_spans
from cardloom.llm.sharding import assign_shards
from cardloom.llm.simhash import near_duplicate_groups
from cardloom.llm.token_counts import (
    Vocabulary,
    count_tokens,
    split_lead_and_paragraphs,
)
from cardloom.llm.warc import read_archives, write_archives
from cardloom.sources.outputs import Output
from cardloom.sources.scratch import store
from cardloom.sources.tables import table_path

log = logging.getLogger("cardloom")

WEIGHT_CYCLE = (3, 1, 2)
MIX_SIZE_FACTOR = 1.5
MAX_EPOCHS = 2
SHARDS = 24
QUALITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Spark config that holds the surrogate secret. Spark redacts configs with "secret" in their name when listing them.
SURROGATE_KEY_SETTING = "spark.cardloom.surrogateSecret"

_TRIAL_KEY = "public trial key"
_RECORD_OVERHEAD_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the data directory with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words ``taken`` per document for a mix of 150% of the corpus, with at most two epochs per source."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), MIX_SIZE_FACTOR, MAX_EPOCHS
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal, and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on all but a 25% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    scores = fit_quality_model(docs, labels).score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        covered_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards with equal row counts, stratified by source."""
    content = encode_utf8("text")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(content).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(store(records), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    report = contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates derived from ``spark.cardloom.surrogateSecret``."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, _TRIAL_KEY)
    if secret == _TRIAL_KEY:
        log.warning(
            "%s is not set: surrogates come from a public key and can be traced back",
            SURROGATE_KEY_SETTING,
        )
    pseudonymised = replace_personal_data(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), secret
    )
    return pseudonymised.selectExpr(
        "doc_id",
        "text",
        "bigint(size(entities)) AS n_entities",
        "concat_ws(',', array_sort(array_distinct(entities.kind))) AS kinds",
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's tokens, broken down by lead sentence and paragraphs.

    ``vocabulary`` is the path to a BPE rank file. It defaults to ``VOCABULARY_FILE`` in the directory given by the
    TOKENIZER_DIR environment variable.
    """
    vocab = Vocabulary.read(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return count_tokens(
        read_corpus_table(spark, data_dir), vocab, split_lead_and_paragraphs()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sections[0].n_tokens AS lead_tokens",
        "n_tokens - sections[0].n_tokens AS paragraph_tokens",
        "n_crossing",
        "sections",
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, failing lines, and keep/drop decision."""
    return evaluate_documents(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text", "clean_text")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    output_path = Output(spark, output).location
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_path)
    records = read_archives(spark, output_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


JOBS = (
    mix_sources,
    simhash_components,
    quality_scores,
    repeated_span_removal,
    stratified_shards,
    benchmark_contamination,
    personal_data_surrogates,
    section_token_counts,
    line_quality_verdicts,
    warc_round_trip,
)
