"""Substring deduplication with suffix arrays: remove every long byte string that occurs in an earlier document.

A corpus-wide suffix array does not fit on one machine, so the suffixes are partitioned by content. Documents are
hash-partitioned into blocks of a few megabytes and split into passages (see ``passages``), whose anchors are hashed
into buckets. Blocks then query the buckets in three rounds, each with a request shuffle and a response shuffle:

1. Find the anchors that occur in multiple documents. Passages with any other anchor cannot contain a duplicate.
2. Handle skew. An anchor with many distinct passages, such as at the edge of a common line, would overload one task.
   Split its passages into single windows, each anchored by its own hash, and find those in multiple documents.
3. Find the bytes of the remaining passages that occur in an earlier document. A block sends one copy of each passage.
   The bucket builds a suffix array per anchor, in which equal windows are adjacent.

Hashes are only used for routing; every removal is based on a byte comparison. All records from one block to one
bucket are packed into a single row, because one row per anchor would be larger than the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from cardloom.llm.arrays import binary_array, lengths_to_offsets, find_runs
from cardloom.llm.documents import encode_utf8
from cardloom.llm.passages import (
    PassageSplitter,
    Passages,
    deduplicate_passages,
    concat_passages,
)
from cardloom.operators.reshape import union_all
from cardloom.operators.skew import shuffle_partitions
from cardloom.operators.tasks import Batches, map_batches

BLOCK_BYTES = 3 << 20
# Blocks shrink to keep all partitions busy, but not below this size: doubling the blocks quadruples the shuffled rows.
MIN_BLOCK_BYTES = 1 << 20
# An anchor with more than roughly this many distinct passages is skewed (flagged as ``crowded``) and gets split.
MAX_VARIANTS = 32

_ROW_BYTES = 16
# Maximum size of a record's numeric header. Any bytes after it are text.
_NUMBER_BYTES = 18
_MAX_ID = np.iinfo(np.int64).max
_MESSAGE_SCHEMA = "receiver int, sender int, records binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
_ANCHOR_REPORT_DTYPE = np.dtype(
    [("anchor", "u4"), ("variant", "u1"), ("shared", "?"), ("crowded", "?")]
)
_ANCHOR_STATUS_DTYPE = np.dtype([("anchor", "u4"), ("crowded", "?")])
_REMOVAL_DTYPE = np.dtype([("number", "u4"), ("start", "u2"), ("stop", "u2")])


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` (byte offsets) and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with
    a smaller id. Substrings are matched against the original input and never cross documents. A span may end inside
    a character, so ``kept`` is binary. Repeats within a document are kept unless an earlier document also has them.

    Null text is treated as empty. Every input row produces an output row. Rows with the same id are not deduplicated
    against each other, and a null id sorts last. A text longer than a block enlarges its block accordingly. Other
    columns are ignored, and an empty DataFrame gives an empty result.
    """
    if not 8 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be from 8 to 10,000")
    texts = docs.select(col("doc_id").cast("bigint"), encode_utf8("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        total_bytes // BLOCK_BYTES + 1,
        min(shuffle_partitions(docs.sparkSession), total_bytes // MIN_BLOCK_BYTES),
    )
    steps = _SpanRemovalSteps(PassageSplitter(min_bytes), num_blocks, MAX_VARIANTS)
    # A cogroup hashes each side's key by its own type, so ``block`` must be an int to match ``receiver``.
    with_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    )
    compressed = map_batches(
        with_block, _compress_texts, "doc_id bigint, text binary, block int"
    )

    def group_by_block() -> GroupedData:
        return compressed.toDF(*compressed.columns).groupBy("block")

    def apply_per_group(groups: GroupedData, step: Callable) -> DataFrame:
        return groups.applyInArrow(
            lambda key, rows: step(key[0].as_py(), rows), _MESSAGE_SCHEMA
        )

    def apply_per_block(
        step: Callable, responses: list[DataFrame], schema: str = _MESSAGE_SCHEMA
    ) -> DataFrame:
        cogrouped = group_by_block().cogroup(union_all(responses).groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda key, rows, messages: step(key[0].as_py(), rows, messages), schema
        )

    def query_buckets(topic: str, requests: DataFrame, step: Callable) -> DataFrame:
        return apply_per_group(requests.groupBy("receiver"), step).withColumn(
            "topic", lit(topic)
        )

    anchors = query_buckets(
        "anchors",
        apply_per_group(group_by_block(), steps.announce_anchors),
        steps.find_recurring,
    )
    windows = query_buckets(
        "windows",
        apply_per_block(steps.announce_windows, [anchors]),
        steps.find_recurring,
    )
    removals = query_buckets(
        "removals",
        apply_per_block(steps.send_passages, [anchors, windows]),
        steps.match,
    )
    return apply_per_block(steps.cut_out, [anchors, windows, removals], _RESULT_SCHEMA)


def _compress_texts(batches: Batches) -> Batches:
    """Compress texts with zstd: every step rereads the shuffled texts, and Spark's default codec barely shrinks prose."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        yield batch.set_column(
            1,
            "text",
            pa.array([compress(text.as_py()) for text in batch["text"]], pa.binary()),
        )


class _DocumentBlock:
    """A block's documents, concatenated in an order that is deterministic across steps and task retries."""

    def __init__(self, docs: pa.Table, splitter: PassageSplitter):
        texts = pa.array(
            map(zstandard.ZstdDecompressor().decompress, docs["text"].to_pylist()),
            pa.binary(),
        )
        docs = docs.set_column(1, "text", texts).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.ids = docs["doc_id"]
        self.bounds = lengths_to_offsets(pc.binary_length(docs["text"]).to_numpy())
        self.data = np.frombuffer(
            b"".join([*docs["text"].to_pylist(), bytes(2 * splitter.length)]), np.uint8
        )
        self.passages = splitter.cut(self.data, self.bounds)

    def doc_ids(self, passages: Passages) -> np.ndarray:
        """Return the document id of each passage."""
        return self.ids.fill_null(_MAX_ID).to_numpy()[
            self._document_at(passages.starts)
        ]

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
        """Remove the given byte ranges and return the block's result table."""
        starts, stops = np.sort(starts), np.sort(stops)
        span_ids = lengths_to_offsets(starts[1:] > stops[:-1])[: len(starts)]
        run_starts, run_lengths = find_runs(self._document_at(starts), span_ids)
        starts = starts[run_starts]
        stops = stops[run_starts + run_lengths - 1]
        span_bounds = np.searchsorted(starts, self.bounds)
        doc_starts = self.bounds[self._document_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        segment_lengths = np.diff(
            np.column_stack((starts, stops)).ravel(), prepend=0, append=len(self.data)
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        return pa.table(
            {
                "doc_id": self.ids,
                "n_bytes": np.diff(self.bounds),
                "spans": pa.ListArray.from_arrays(span_bounds, spans),
                "kept": binary_array(
                    kept_bytes,
                    self.bounds - lengths_to_offsets(stops - starts)[span_bounds],
                ),
            }
        )

    def _document_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1


@dataclass(frozen=True)
class _SpanRemovalSteps:
    """The executor-side steps of span removal, each of which processes one block or one bucket."""

    cutter: PassageSplitter
    buckets: int
    max_variants: int

    def announce_anchors(self, block_id: int, docs: pa.Table) -> pa.Table:
        """Round 1: report the block's anchors to their buckets."""
        block = _DocumentBlock(docs, self.cutter)
        return self._announce(block_id, block, block.passages)

    def announce_windows(
        self, block_id: int, docs: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Round 2: report the individual windows of the block's passages that have skewed anchors."""
        block = _DocumentBlock(docs, self.cutter)
        return self._announce(block_id, block, self._crowded_windows(block, responses))

    def find_recurring(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        """Tell each block which of its anchors in this bucket occur in multiple documents, and which are skewed."""
        reports, senders = _decode_messages(messages, _ANCHOR_REPORT_DTYPE)
        order = np.argsort(reports["anchor"].astype(np.int64) << 8 | reports["variant"])
        anchors = reports["anchor"][order]
        variants = reports["variant"][order]
        senders = senders[order]
        run_starts, run_lengths = find_runs(anchors)
        is_shared = reports["shared"][order] | (
            senders != np.repeat(senders[run_starts], run_lengths)
        )
        is_recurring = np.repeat(
            np.logical_or.reduceat(is_shared, run_starts), run_lengths
        )
        is_skewed = self._too_varied(anchors, variants) | np.logical_or.reduceat(
            reports["crowded"][order], run_starts
        )
        is_skewed = np.repeat(is_skewed, run_lengths)
        return _encode_messages(
            bucket_id,
            senders[is_recurring],
            _ANCHOR_STATUS_DTYPE,
            anchors[is_recurring],
            is_skewed[is_recurring],
        )

    def send_passages(
        self, block_id: int, docs: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Round 3: send the block's earliest copy of each passage that may contain a duplicate."""
        block = _DocumentBlock(docs, self.cutter)
        passages = self._suspects(block, responses)
        contents = self.cutter.contents(block.data, passages)
        doc_ids = block.doc_ids(passages)
        earliest = deduplicate_passages(contents, doc_ids)[0]
        routing_keys = self._addresses(passages.take(earliest))
        fields = (
            routing_keys,
            np.arange(len(earliest)),
            doc_ids[earliest],
            contents[earliest],
        )
        return _encode_messages(
            block_id, routing_keys >> 32, self._passage_record, *fields
        )

    def match(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        """Send each block the bytes to remove from its passages: one range per passage, since its windows overlap."""
        records, senders = _decode_messages(messages, self._passage_record)
        earliest, inverse = deduplicate_passages(records["content"], records["doc_id"])
        distinct = records[earliest]
        is_duplicate = self.cutter.earlier_windows(
            distinct["content"], distinct["anchor"], distinct["doc_id"]
        )[inverse]
        is_later_copy = records["doc_id"] > distinct["doc_id"][inverse]
        is_duplicate[is_later_copy] = (
            np.arange(is_duplicate.shape[1])
            < records["content"]["windows"][is_later_copy, None]
        )
        has_match = is_duplicate.any(axis=1)
        first = is_duplicate[has_match].argmax(axis=1)
        last = is_duplicate.shape[1] - 1 - is_duplicate[has_match, ::-1].argmax(axis=1)
        return _encode_messages(
            bucket_id,
            senders[has_match],
            _REMOVAL_DTYPE,
            records["number"][has_match],
            first,
            last + self.cutter.length,
        )

    def cut_out(self, block_id: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Apply each passage's removal range to all its copies in the block."""
        block = _DocumentBlock(docs, self.cutter)
        passages = self._suspects(block, responses)
        doc_ids = block.doc_ids(passages)
        earliest, inverse = deduplicate_passages(
            self.cutter.contents(block.data, passages), doc_ids
        )
        records = _decode_messages(
            _filter_by_topic(responses, "removals"), _REMOVAL_DTYPE
        )[0]
        removals = np.zeros(len(earliest), _REMOVAL_DTYPE)
        removals[records["number"]] = records
        is_later_copy = doc_ids > doc_ids[earliest][inverse]
        sizes = passages.windows + self.cutter.length - 1
        starts = passages.starts + np.where(
            is_later_copy, 0, removals["start"][inverse]
        )
        stops = passages.starts + np.where(
            is_later_copy, sizes, removals["stop"][inverse]
        )
        return block.without(starts[starts < stops], stops[starts < stops])

    @property
    def _passage_record(self) -> np.dtype:
        return np.dtype(
            [
                ("anchor", "u4"),
                ("number", "u4"),
                ("doc_id", "i8"),
                ("content", self.cutter.content),
            ]
        )

    def _addresses(self, passages: Passages) -> np.ndarray:
        """Return each anchor's routing key: its bucket in the upper 32 bits and its id in that bucket in the lower 32."""
        return (
            (passages.anchors >> 32) % self.buckets << 32
            | passages.anchors & 0xFFFFFFFF
        ).astype(np.int64)

    def _announce(
        self, block_id: int, block: _DocumentBlock, passages: Passages
    ) -> pa.Table:
        """Report each anchor once per variant (a one-byte passage digest), or only once if it is skewed in this block."""
        routing_keys = self._addresses(passages)
        variants = self.cutter.digests(block.data, passages).astype(np.uint8)
        order = np.lexsort((variants, routing_keys))
        routing_keys = routing_keys[order]
        variants = variants[order]
        doc_ids = block.doc_ids(passages)[order]
        run_starts, run_lengths = find_runs(routing_keys)
        is_skewed = np.repeat(self._too_varied(routing_keys, variants), run_lengths)
        report_idx = find_runs(routing_keys, variants * ~is_skewed)[0]
        is_shared = np.logical_or.reduceat(
            doc_ids != np.repeat(doc_ids[run_starts], run_lengths), report_idx
        )
        return _encode_messages(
            block_id,
            routing_keys[report_idx] >> 32,
            _ANCHOR_REPORT_DTYPE,
            routing_keys[report_idx],
            variants[report_idx],
            is_shared,
            is_skewed[report_idx],
        )

    def _too_varied(self, anchors: np.ndarray, variants: np.ndarray) -> np.ndarray:
        """Return whether each distinct anchor exceeds ``max_variants``. The input must be sorted."""
        return (
            find_runs(anchors[find_runs(anchors, variants)[0]])[1] > self.max_variants
        )

    def _recurring(
        self, passages: Passages, responses: pa.Table, crowded: list[bool]
    ) -> Passages:
        statuses, senders = _decode_messages(responses, _ANCHOR_STATUS_DTYPE)
        selected_keys = (senders << 32 | statuses["anchor"])[
            np.isin(statuses["crowded"], crowded)
        ]
        return passages.take(
            pc.is_in(self._addresses(passages), pa.array(selected_keys)).to_numpy(
                zero_copy_only=False
            )
        )

    def _crowded_windows(self, block: _DocumentBlock, responses: pa.Table) -> Passages:
        skewed_passages = self._recurring(
            block.passages, _filter_by_topic(responses, "anchors"), crowded=[True]
        )
        return self.cutter.single_windows(block.data, skewed_passages)

    def _suspects(self, block: _DocumentBlock, responses: pa.Table) -> Passages:
        whole_passages = self._recurring(
            block.passages, _filter_by_topic(responses, "anchors"), crowded=[False]
        )
        split_windows = self._recurring(
            self._crowded_windows(block, responses),
            _filter_by_topic(responses, "windows"),
            [False, True],
        )
        return concat_passages([whole_passages, split_windows])


def _encode_messages(
    sender: int, receivers: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.Table:
    """Serialize records into one row per receiver."""
    order = np.argsort(receivers, kind="stable")
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values[order]
    run_starts, run_lengths = find_runs(receivers[order])
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        _pack_records(records[start : start + length], compressor)
        for start, length in zip(run_starts, run_lengths)
    ]
    return pa.table(
        {
            "receiver": receivers[order[run_starts]].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _pack_records(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress the numeric headers by byte plane, then the texts. They compress far better separately than interleaved."""
    rows = records.view(np.uint8).reshape(len(records), -1)
    stream = compressor.compressobj(records.nbytes)
    headers = stream.compress(rows[:, :_NUMBER_BYTES].T.tobytes()) + stream.flush(
        zstandard.COMPRESSOBJ_FLUSH_BLOCK
    )
    return headers + stream.compress(rows[:, _NUMBER_BYTES:].tobytes()) + stream.flush()


def _unpack_records(parcel: bytes, size: int) -> np.ndarray:
    """Convert a decompressed payload into one row of ``size`` bytes per record."""
    data = np.frombuffer(parcel, np.uint8)
    width = min(size, _NUMBER_BYTES)
    count = len(data) // size
    return np.hstack(
        (
            data[: count * width].reshape(width, count).T,
            data[count * width :].reshape(count, -1),
        )
    )


def _filter_by_topic(responses: pa.Table, topic: str) -> pa.Table:
    return responses.filter(pc.equal(responses["topic"], topic))


def _decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize all messages and return their records along with each record's sender."""
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = [
        _unpack_records(decompress(payload), dtype.itemsize).tobytes()
        for payload in messages["records"].to_pylist()
    ]
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        messages["sender"].to_numpy().astype(np.int64), counts
    )
