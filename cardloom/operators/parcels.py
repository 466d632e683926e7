"""Compressed columnar shuffle for processing one bucket of keys at a time with NumPy or Arrow.

Spark's row-based shuffle uses eight bytes per cell before compression. Here each task serialises the rows for a
bucket into a payload, a small Parquet file in a binary column, and Spark shuffles the payloads. The bucket count
grows with the table, so rows per task stay roughly constant. Skewed keys must be salted or excluded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.functions.text import quoted
from cardloom.operators.reshape import union_all
from cardloom.operators.tasks import Batches, map_batches

CELLS_PER_BUCKET = 16_000_000
BUCKET = "_bucket"

_MIN_CELLS_PER_BUCKET = 500_000
_PACK_BUFFER_BYTES = 128 << 20
_ENCODING_SAMPLE_ROWS = 10_000
_TYPED_ENCODINGS = {
    "int32": "DELTA_BINARY_PACKED",
    "int64": "DELTA_BINARY_PACKED",
    "timestamp[us]": "DELTA_BINARY_PACKED",
    "double": "BYTE_STREAM_SPLIT",
    "string": "DELTA_BYTE_ARRAY",
}
_PACKED_SCHEMA = "bucket int, parcel binary"


def bucket_count(df: DataFrame, width: int) -> int:
    """Return the number of buckets ``df`` needs at ``width`` columns per row. Small tables get up to one per core."""
    cell_count = df.count() * width
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, math.ceil(cell_count / _MIN_CELLS_PER_BUCKET)),
        math.ceil(cell_count / CELLS_PER_BUCKET),
    )


def hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Return the bucket id for each row's key.

    Buckets are contiguous hash ranges. Rows colocated by an earlier shuffle on this key therefore stay together
    in a few large payloads, even if the number of buckets has changed.
    """
    key_hash = shiftrightunsigned(xxhash64(*map(quoted, keys)), 32)
    return shiftright(key_hash * buckets, 32).cast("int")


@dataclass(frozen=True)
class PackedRows:
    """Rows with the given ``schema``, serialised for a shuffle into ``buckets`` partitions.

    If ``reused`` is set, all downstream jobs read the same shuffle files.
    """

    packed: DataFrame
    schema: StructType
    buckets: int
    reused: bool = False

    @classmethod
    def by_key(cls, df: DataFrame, keys: Sequence[str], buckets: int) -> PackedRows:
        """Pack a DataFrame so that rows with equal ``keys`` are assigned to the same bucket."""

        def pack_batches(batches: Batches) -> Batches:
            buffer, buffer_bytes = [], 0
            for batch in batches:
                buffer.append(batch)
                buffer_bytes += batch.nbytes
                if buffer_bytes >= _PACK_BUFFER_BYTES:
                    yield from _pack_by_bucket(pa.Table.from_batches(buffer), "_target")
                    buffer, buffer_bytes = [], 0
            if buffer:
                yield from _pack_by_bucket(pa.Table.from_batches(buffer), "_target")

        # Rename columns by position, because mapInArrow would parse a dot in a name as a field access.
        positional_names = map(str, range(len(df.columns)))
        bucketed_df = df.select("*", hash_bucket(keys, buckets)).toDF(
            *positional_names, "_target"
        )
        return cls(
            map_batches(bucketed_df, pack_batches, _PACKED_SCHEMA), df.schema, buckets
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: StructType, *others: PackedRows
    ) -> DataFrame:
        """Apply ``func`` to each bucket, passing one table of these rows and one for each of ``others``."""
        schema = schema.toNullable()
        arrow_schema = to_arrow_schema(schema)
        return self._map(
            lambda *tables: func(*tables).cast(arrow_schema).to_batches(10_000),
            schema,
            others,
        )

    def relay(
        self, func: Callable[..., pa.Table], schema: StructType, *others: PackedRows
    ) -> PackedRows:
        """Like ``apply``, but immediately repack the output by its ``BUCKET`` column for another shuffle."""
        packed_df = self._map(
            lambda *tables: _pack_by_bucket(func(*tables), BUCKET),
            _PACKED_SCHEMA,
            others,
        )
        return PackedRows(
            packed_df,
            StructType([field for field in schema if field.name != BUCKET]),
            self.buckets,
        )

    def _map(
        self,
        func: Callable[..., Batches],
        schema: str | StructType,
        others: Sequence[PackedRows],
    ) -> DataFrame:
        sides = [self, *others]
        schemas = [to_arrow_schema(side.schema) for side in sides]

        def process_bucket(batches: Batches) -> Batches:
            tables = [[] for _ in schemas]
            for batch in batches:
                for side, payload in zip(batch["side"].to_pylist(), batch["parcel"]):
                    chunk = pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
                        use_threads=False
                    )
                    tables[side].append(chunk.rename_columns(schemas[side].names))
            if tables[0]:
                tables = [
                    pa.concat_tables(chunks or [s.empty_table()])
                    for chunks, s in zip(tables, schemas)
                ]
                tables = [table.combine_chunks() for table in tables]
                yield from func(*tables)

        packed_df = union_all(
            side.packed.withColumn("side", lit(index))
            for index, side in enumerate(sides)
        )
        shuffled_df = packed_df.repartitionById(self.buckets, "bucket")
        if self.reused:
            shuffled_df = shuffled_df.sparkSession.createDataFrame(
                shuffled_df.rdd, shuffled_df.schema
            )
        return map_batches(shuffled_df, process_bucket, schema)


def _pack_by_bucket(table: pa.Table, bucket: str) -> Iterator[pa.RecordBatch]:
    """Yield one payload per value of the ``bucket`` column, preserving row order and naming columns by position."""
    bucket_ids = table[bucket].to_numpy()
    table = table.drop_columns(bucket).take(np.argsort(bucket_ids, kind="stable"))
    table = pa.table(
        table.columns, names=[str(index) for index in range(table.num_columns)]
    )
    bucket_ids, sizes = np.unique(bucket_ids, return_counts=True)
    partitions = [
        table.slice(end - size, size) for end, size in zip(np.cumsum(sizes), sizes)
    ]
    if not partitions:
        return
    median_partition = sorted(partitions, key=len)[len(partitions) // 2]
    encodings = _choose_encodings(
        median_partition.slice(0, min(_ENCODING_SAMPLE_ROWS, len(table) // 20 + 1))
    )
    for bucket_id, partition in zip(bucket_ids, partitions):
        payload = _to_parquet_buffer(partition, encodings).to_pybytes()
        yield pa.record_batch(
            {"bucket": pa.array([bucket_id], pa.int32()), "parcel": [payload]}
        )


def _choose_encodings(rows: pa.Table) -> dict[str, str]:
    """Return the best encoding for each column of ``rows`` that compresses better without dictionary encoding."""
    plain_encodings = dict.fromkeys(rows.column_names, "PLAIN")
    typed_encodings = {
        field.name: _TYPED_ENCODINGS.get(str(field.type), "PLAIN")
        for field in rows.schema
    }
    best = {}
    for encodings in (plain_encodings, typed_encodings, {}):
        row_group = pq.read_metadata(
            pa.BufferReader(_to_parquet_buffer(rows, encodings))
        ).row_group(0)
        for column in map(row_group.column, range(row_group.num_columns)):
            name, size = column.path_in_schema, column.total_compressed_size
            if name not in best or size < best[name][0]:
                best[name] = size, encodings.get(name)
    return {name: encoding for name, (_, encoding) in best.items() if encoding}


def _to_parquet_buffer(rows: pa.Table, encodings: dict[str, str]) -> pa.Buffer:
    """Serialise ``rows`` to an in-memory Parquet file. Columns not in ``encodings`` are dictionary-encoded."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        use_dictionary=[name for name in rows.column_names if name not in encodings],
        column_encoding=encodings,
    )
    return sink.getvalue()


def factorise_keys(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Encode each row's key as a 0-based integer, in order of first appearance. Nulls compare equal."""
    codes = None
    for key in keys:
        encoded = pc.dictionary_encode(
            table[key].combine_chunks(), null_encoding="encode"
        )
        if codes is not None:
            encoded = pc.dictionary_encode(
                codes * len(encoded.dictionary) + encoded.indices.to_numpy()
            )
        codes = encoded.indices.to_numpy().astype(np.int64)
    return codes


def look_up(key: str, facts: pa.Table, *lookups: pa.Table) -> pa.Table:
    """Left-join one bucket to lookup tables with one row per key. Output is grouped by key, which compresses well."""
    facts = facts.take(np.argsort(factorise_keys(facts, [key]), kind="stable"))
    columns = dict(zip(facts.column_names, facts.columns))
    for lookup in lookups:
        matched = lookup.drop_columns(key).take(
            pc.index_in(facts[key], lookup[key].combine_chunks(), skip_nulls=True)
        )
        columns.update(zip(matched.column_names, matched.columns))
    return pa.table(columns)


def lookup_result_schema(key: str, facts: DataFrame, *lookups: DataFrame) -> StructType:
    """Return the output schema of ``look_up``."""
    return StructType(
        [
            *facts.schema,
            *(
                field
                for lookup in lookups
                for field in lookup.schema
                if field.name != key
            ),
        ]
    )
