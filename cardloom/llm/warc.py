"""Deterministic, sharded WARC archive writer and reader.

Pages are range-partitioned and sorted by id into shards of roughly equal size. Each shard is written by one task,
which rolls over to a new file based on compressed size. The manifest is written last and commits the write: readers
only see the files it lists. The same pages and settings produce byte-identical files, regardless of input order or
partitioning.

Tasks access the folder through PyArrow, so it must be on a shared mount, HDFS, S3, GCS or Azure storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.llm.documents import encode_utf8
from cardloom.llm.warc_files import build_page_record, read_pages, write_files
from cardloom.operators.numbering import number_rows
from cardloom.operators.reshape import union_all
from cardloom.operators.skew import find_heavy_keys, lookup_join, shuffle_partitions
from cardloom.operators.tasks import Batches, map_batches
from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import store

_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string, first_page_id bigint, last_page_id bigint"
_PAGE_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, "
    "payload_digest string, file string"
)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_BATCH_BYTES = 4 << 20
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class ArchiveSettings:
    """Sharding, file size and deduplication settings for the WARC writer.

    A shard holds about ``shard_bytes`` before compression, or less if needed to reach ``min_shards``. A file only
    exceeds ``file_bytes`` if it holds a single oversized record. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored in full and the others become
    revisit records. ``captured`` is the timestamp of every record.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 4 << 30
    min_shards: int = 24
    min_revisit_bytes: int = 0
    captured: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc)


def write_archives(
    pages: DataFrame, location: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    The output folder must not already contain a manifest. A failed write can be retried; its orphaned files are
    never read.

    Null html becomes an empty payload. URLs are percent-encoded as needed and default to ``about:blank``. Null ids
    sort first and count as the smallest. Duplicate rows each get a record, with ties broken by the smaller URL.
    An oversized page gets its own file. Other columns are ignored, and empty input produces an empty manifest.
    """
    folder = Folder(pages.sparkSession, location)
    uri = folder.uri()
    arrow_schema = _arrow_schema(_MANIFEST_SCHEMA)
    pages = pages.select(
        col("page_id").cast("bigint"), "url", encode_utf8("html").alias("payload")
    )
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    metadata_df = _list_pages(pages, settings)

    # Each revisit marker sorts just before its page, which avoids shuffling the payloads again for a join.
    markers_df = metadata_df.where("NOT original.page_id <=> page_id").where(
        "original IS NOT NULL"
    )
    rows_df = union_all([pages, markers_df.select("page_id", "content", "original")])
    bucketizer = Bucketizer(
        splits=_shard_bounds(metadata_df, settings),
        inputCol="position",
        outputCol="shard",
    )
    sharded_df = bucketizer.transform(
        rows_df.withColumn(
            "position", expr("coalesce(double(page_id), double('-inf'))")
        )
    )
    sorted_df = sharded_df.repartition(
        len(bucketizer.getSplits()) - 1, "shard"
    ).sortWithinPartitions("shard", "page_id", "content", isnull("original"), "url")

    def write_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for shard, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
        ):
            entries = write_files(
                _iter_compressed_records(rows, settings),
                uri,
                int(shard),
                settings.file_bytes,
                settings.captured,
            )
            yield pa.RecordBatch.from_pylist(list(entries), arrow_schema)

    return store(
        map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA),
        folder.path("manifest"),
    )


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per page record from the files in the manifest, validating block digests and record counts.

    A revisit record has a null ``payload`` but keeps the original's size and digest, with the original page's id in
    ``refers_to``.
    """
    folder = Folder(spark, location)
    if not folder.matching("manifest/_SUCCESS"):
        raise FileNotFoundError(f"no finished archive under {location}")
    uri = folder.uri()
    arrow_schema = _arrow_schema(_PAGE_SCHEMA)

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for page in read_pages(uri, entry["file"], entry["records"]):
                rows.append(page)
                buffered_bytes += _HEADER_BYTES + page["payload_bytes"]
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(folder.path("manifest"))
    return map_batches(
        manifest.repartition(min(manifest.count(), shuffle_partitions(spark)) or 1),
        read_partition,
        _PAGE_SCHEMA,
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _list_pages(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Return page metadata without payloads, adding the ``original`` page for duplicates eligible for revisits."""
    sizes_df = pages.select(
        "page_id", "url", "content", octet_length("payload").alias("size")
    )
    sizes_df = store(sizes_df.withColumn("serial", monotonically_increasing_id()))
    eligible_df = sizes_df.where(col("size") >= settings.min_revisit_bytes)
    originals_df = eligible_df.groupBy("content").agg(
        expr("IF(count(*) > 1, min(struct(page_id, url)), NULL) AS original")
    )
    return store(
        lookup_join(
            sizes_df,
            originals_df.dropna(),
            find_heavy_keys(sizes_df, ["content"]),
            "serial",
        )
    )


def _shard_bounds(metadata_df: DataFrame, settings: ArchiveSettings) -> list[float]:
    """Compute shard boundaries from a size-weighted hash sample of page ids.

    Spark's built-in range sampling is not deterministic across runs.
    """
    size = col("size") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(size)).first()[0] or 0
    num_shards = max(settings.min_shards, math.ceil(total_bytes / settings.shard_bytes))
    interval = total_bytes // (num_shards * _SAMPLES_PER_SHARD) + 1
    sample_df = (
        metadata_df.where(pmod(xxhash64("page_id"), lit(interval)) < size)
        .select("page_id")
        .dropna()
    )
    bounds_df = number_rows(sample_df, ["page_id"]).where(
        col("position") % _SAMPLES_PER_SHARD == 0
    )
    return [
        -math.inf,
        *(sorted({float(row.page_id) for row in bounds_df.collect()}) or [0.0]),
        math.inf,
    ]


def _iter_compressed_records(
    rows: Iterator[dict], settings: ArchiveSettings
) -> Iterator[tuple[int | None, bytes]]:
    """Yield (page id, compressed record) pairs from a shard's sorted pages and revisit markers."""
    for (page_id, _), group in groupby(rows, itemgetter("page_id", "content")):
        original, occurrence = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            yield page_id, build_page_record(
                row, original, occurrence, settings.captured
            )
            occurrence += 1
            if len(row["payload"]) >= settings.min_revisit_bytes:
                original = original or row
