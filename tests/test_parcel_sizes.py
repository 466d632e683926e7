"""Tests that packed batches stay small in number and size as the bucket count grows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cardloom.operators.gaps import GapSpec
from cardloom.operators.parcels import PackedRows, hash_bucket
from cardloom.operators.skew import HeavyKeys


def test_rebucketing_has_bounded_fan_out(spark):
    df = spark.range(5_000).repartitionById(7, hash_bucket(["id"], 7))
    batches = PackedRows.by_key(df, ["id"], 11).packed.collect()
    assert {batch.bucket for batch in batches} == set(range(11))
    assert len(batches) < 7 + 11


def test_sorted_timestamps_and_ids_compress_well_and_round_trip(spark):
    deltas = np.random.default_rng(0).integers(0, 4, 20_000)
    timestamps = pa.array(np.cumsum(deltas) * 1_000_000, pa.timestamp("us"))
    table = pa.table(
        {"0": timestamps, "1": [f"purchase-{i:012d}" for i in range(len(timestamps))]}
    )
    df = spark.createDataFrame(table, "`0` timestamp_ntz, `1` string").coalesce(1)
    (batch,) = PackedRows.by_key(df, ["1"], 1).packed.collect()
    assert pq.read_table(pa.BufferReader(batch.parcel)).equals(table)
    assert len(batch.parcel) < 2 * len(table)


def test_packed_gap_output_is_sorted_by_time(spark):
    events = spark.range(100).selectExpr("id", "id % 3 AS card", "100 - id AS time")
    rows = (
        GapSpec({"gap": ["card"]}, "time", "id")
        .add(events, HeavyKeys(("card",)), packed=True)
        .collect()
    )
    assert [(row.time, row.gap) for row in rows] == [
        (time, 3 if time > 3 else None) for time in range(1, 101)
    ]
