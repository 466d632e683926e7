"""Time since the previous event with the same key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct, xxhash64

from cardloom.functions.numbers import floor_divide
from cardloom.functions.text import quoted
from cardloom.operators.parcels import PackedRows, bucket_count, factorise_keys
from cardloom.operators.reshape import select_columns
from cardloom.operators.skew import HeavyKeys
from cardloom.sources.scratch import store

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class GapSpec:
    """Specification of time gap columns. ``keys`` maps each output column to its partition key.

    Events are ordered by ``time``, in whole seconds, then by the unique ``row_id``. The gap is null for a key's
    first event and 0 for an event that ties with its predecessor. Null is treated as a regular key value.
    """

    keys: Mapping[str, Sequence[str]]
    time: str
    row_id: str

    def add(
        self, events: DataFrame, heavy_keys: HeavyKeys, packed: bool = False
    ) -> DataFrame:
        """Add the gap columns. ``heavy_keys`` describes the skew of the columns shared by all keys.

        With ``packed``, non-skewed keys are shuffled as ``PackedRows``, which is worthwhile if all columns are
        used. Each bucket is then sorted by time, so timestamps and derived columns compress best when stored.
        """

        def add_by_bucket(df: DataFrame) -> DataFrame:
            schema = self.add_by_window(df).schema
            packed_rows = PackedRows.by_key(
                df, heavy_keys.columns, bucket_count(events, len(schema))
            )
            return packed_rows.apply(partial(self.add_to_bucket, grouped=False), schema)

        return heavy_keys.route(
            events, add_by_bucket if packed else self.add_by_window, self.add_by_day
        )

    @property
    def add_to_bucket(self) -> Callable[..., pa.Table]:
        """Arrow version of ``add_by_window`` for one bucket. Output is grouped by the shortest key, in time order."""
        return partial(_add_gap_columns, self.keys, self.time, self.row_id)

    def add_by_window(self, events: DataFrame) -> DataFrame:
        """Add all gaps with one shuffle on the shared key columns. Each key's rows must fit in one task."""
        first_key, *other_keys = self.keys.values()
        shared_columns = [
            column for column in first_key if all(column in key for key in other_keys)
        ]
        result_df = events.repartition(*shared_columns)
        # Process the shared key last so the output is sorted by it. Prefix composite keys with their hash, which
        # resolves most sort comparisons without reading the full rows.
        for name, key in sorted(self.keys.items(), key=lambda item: -len(item[1])):
            partition_key = key if len(key) == 1 else [xxhash64(*key), *key]
            previous_time = lag(self.time).over(
                Window.partitionBy(*partition_key).orderBy(self.time, self.row_id)
            )
            result_df = result_df.withColumn(name, col(self.time) - previous_time)
        return select_columns(result_df, [*events.columns, *self.keys])

    def add_by_day(self, events: DataFrame) -> DataFrame:
        """Add gaps for keys of any size. Window partitions hold at most one row per second of a day, or per day.

        The events are read several times, so they are materialised first to avoid refiltering a larger table.
        """
        result_df = events = store(events)
        for name, key in self.keys.items():
            result_df = result_df.join(
                self._leading_gaps(events, key, name), self.row_id, "left"
            )
        # An unmatched event has the same timestamp as an earlier one, so its gap is 0.
        gap_exprs = [
            f"IF({name} IS NULL, 0, {name}.seconds) AS {name}"
            for name in map(quoted, self.keys)
        ]
        return result_df.selectExpr(*map(quoted, events.columns), *gap_exprs)

    def _leading_gaps(
        self, events: DataFrame, key: Sequence[str], name: str
    ) -> DataFrame:
        """Return the gap of the first event per key and second, as a struct column ``name``."""
        per_second_df = (
            events.groupBy(*key, self.time)
            .agg(F.min(self.row_id).alias(self.row_id))
            .withColumn("_day", expr(floor_divide(quoted(self.time), _SECONDS_PER_DAY)))
        )
        # Carry each active day's last timestamp, without a row id, into the key's next active day.
        carryover_df = (
            events.groupBy(
                *key,
                expr(floor_divide(quoted(self.time), _SECONDS_PER_DAY)).alias("_day"),
            )
            .agg(F.max(self.time).alias(self.time))
            .withColumn(
                "_day", lead("_day").over(Window.partitionBy(*key).orderBy("_day"))
            )
            .filter("_day IS NOT NULL")
        )
        previous_time = lag(self.time).over(
            Window.partitionBy(*key, "_day").orderBy(self.time)
        )
        return (
            per_second_df.unionByName(carryover_df, allowMissingColumns=True)
            .select(
                self.row_id,
                struct((col(self.time) - previous_time).alias("seconds")).alias(name),
            )
            .filter(col(self.row_id).isNotNull())
        )


def _add_gap_columns(
    keys: Mapping[str, Sequence[str]],
    time: str,
    row_id: str,
    events: pa.Table,
    grouped: bool = True,
) -> pa.Table:
    sort_keys = [(time, "ascending"), (row_id, "ascending")]
    time_order = pc.sort_indices(
        events, sort_keys, null_placement="at_start"
    ).to_numpy()
    times, gaps = events[time].combine_chunks(), {}
    for name, key in sorted(keys.items(), key=lambda item: -len(item[1])):
        codes = factorise_keys(events, key)
        key_order = time_order[np.argsort(codes[time_order], kind="stable")]
        is_same_key = np.diff(codes[key_order]) == 0
        previous_indices = np.full(len(key_order), -1)
        previous_indices[key_order[1:][is_same_key]] = key_order[:-1][is_same_key]
        gaps[name] = pc.subtract_checked(
            times, times.take(pa.array(previous_indices, mask=previous_indices < 0))
        )
    for name in keys:
        events = events.append_column(name, gaps[name])
    return events.take(key_order if grouped else time_order)
