"""Add calendar parts, time gaps and merchant attributes to purchases without dropping or duplicating rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.catalog import job
from cardloom.functions.calendar import (
    ALL_PARTS,
    calendar_parts,
    calendar_parts_from_epoch,
    epoch_seconds,
)
from cardloom.functions.numbers import floor_divide
from cardloom.operators.gaps import GapSpec
from cardloom.operators.numbering import number_rows
from cardloom.operators.parcels import PackedRows, bucket_count
from cardloom.operators.reshape import stack_frames
from cardloom.operators.skew import (
    HeavyKeys,
    PackedLookup,
    Step,
    broadcast_limit,
    find_all_heavy_keys,
    find_heavy_keys,
    lookup_join,
)
from cardloom.operators.tasks import run_concurrently
from cardloom.plans.preparation.merchants import (
    estimate_max_clean_bytes,
    consolidate_merchants,
)
from cardloom.sources.csv_files import read_csv, replace_csv
from cardloom.sources.outputs import Output
from cardloom.sources.schemas import PURCHASE_FIELDS
from cardloom.sources.tables import read_purchase_sources, read_table

CARD_GAP = "elapsed_since_last_purchase"
MERCHANT_GAP = "elapsed_since_last_merch_purchase"
GAP_KEYS = {CARD_GAP: ("card_id",), MERCHANT_GAP: ("card_id", "merchant_id")}

# Columns present in both the purchase and merchant tables.
SHARED_ATTRIBUTES = ("category_1", "merchant_category_id", "subsector_id")
NO_HEAVY_MERCHANTS = HeavyKeys(("merchant_id",))

_DAY_PARTS = [part for part in ALL_PARTS if part != "Elapsed"]
_DAY_COLUMNS = [f"purchase_{part}" for part in _DAY_PARTS]
_SECONDS_PER_DAY = 86_400


def build_purchase_gaps(*names: str) -> GapSpec:
    """Build a spec for the named gaps in ``GAP_KEYS``, ordering purchases by time and then by ``txn_id``."""
    return GapSpec(
        {name: GAP_KEYS[name] for name in names},
        time="purchase_Elapsed",
        row_id="txn_id",
    )


def add_elapsed(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_Elapsed``, the purchase time in whole seconds since the Unix epoch."""
    return purchases.selectExpr(
        "*", *calendar_parts("purchase_date", "purchase_", ["Elapsed"])
    )


def expand_date(df: DataFrame) -> DataFrame:
    """Replace ``purchase_date`` with the remaining calendar parts, inserted before ``purchase_Elapsed``.

    The parts are derived from ``purchase_Elapsed`` alone, so upstream shuffles need only that column for them.
    """
    columns = [name for name in df.columns if name != "purchase_date"]
    index = columns.index("purchase_Elapsed")
    epoch_days = floor_divide("purchase_Elapsed", _SECONDS_PER_DAY)
    dated_df = df.selectExpr(
        *columns, f"date_from_unix_date(int({epoch_days})) AS purchase_date"
    )
    return dated_df.selectExpr(
        *columns[:index],
        *calendar_parts("purchase_date", "purchase_", _DAY_PARTS),
        *columns[index:],
    )


def clean_purchases(
    purchases: DataFrame, merchant_gap: bool = True, packed: bool = False
) -> DataFrame:
    """Add calendar parts and the seconds since the card's previous purchase, overall and optionally per merchant."""
    gap_spec = (
        build_purchase_gaps(CARD_GAP, MERCHANT_GAP)
        if merchant_gap
        else build_purchase_gaps(CARD_GAP)
    )
    return expand_date(
        gap_spec.add(
            add_elapsed(purchases), find_heavy_keys(purchases, ["card_id"]), packed
        )
    )


def join_merchants(
    purchases: DataFrame,
    merchants: DataFrame,
    heavy_keys: HeavyKeys | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Left join purchases to cleaned merchants. Unmatched purchases get null merchant attributes.

    Attributes present on both sides get the suffix ``_transaction`` or ``_merchant``. If ``buckets`` is
    set, both sides are shuffled as ``PackedRows`` in that many buckets.
    """
    join_args = (
        *_suffix_shared_columns(purchases, merchants),
        heavy_keys or find_heavy_keys(purchases, ["merchant_id"]),
        "txn_id",
    )
    return (
        PackedLookup(*join_args, buckets).rows() if buckets else lookup_join(*join_args)
    )


def _suffix_shared_columns(
    purchases: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        purchases.withColumnsRenamed(
            {name: f"{name}_transaction" for name in SHARED_ATTRIBUTES}
        ),
        merchants.withColumnsRenamed(
            {name: f"{name}_merchant" for name in SHARED_ATTRIBUTES}
        ),
    )


def enrich_clean_purchases(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """Apply ``join_merchants`` to the output of ``clean_purchases`` without shuffling its calendar parts."""
    pruned_df = clean.drop(*_DAY_COLUMNS)
    if estimate_max_clean_bytes(merchants) <= broadcast_limit(clean.sparkSession):
        return expand_date(
            join_merchants(pruned_df, broadcast(merchants), NO_HEAVY_MERCHANTS)
        )
    buckets = bucket_count(pruned_df, len(pruned_df.columns) + len(merchants.columns))
    return expand_date(join_merchants(pruned_df, merchants, buckets=buckets))


@dataclass(frozen=True)
class Enrichment:
    """A plan equivalent to ``clean_purchases`` then ``join_merchants``, optimized for per-card processing.

    ``heavy_merchants`` is None if the merchant table is small enough to broadcast.
    """

    purchases: DataFrame
    merchants: DataFrame
    heavy_cards: HeavyKeys
    heavy_merchants: HeavyKeys | None

    def rows(
        self, transform_light: Step | None = None, transform_heavy: Step = lambda df: df
    ) -> DataFrame:
        """Return the enriched purchases, with the optional transforms applied.

        Non-skewed cards are passed to ``transform_light`` partitioned by card, so it can group them without
        another shuffle. Rows of skewed cards stay spread across partitions and go to ``transform_heavy``.
        """
        gap_spec = build_purchase_gaps(*GAP_KEYS)

        def enrich_light(df: DataFrame) -> DataFrame:
            if transform_light is None or self.heavy_merchants is None:
                enriched_df = self._attach(gap_spec.add_by_window(df))
            else:
                # Join first, because shuffling by merchant would undo the partitioning by card.
                joined_df = self._attach(df)
                num_cols = len(df.columns)
                enriched_df = gap_spec.add_by_window(joined_df).select(
                    *joined_df.columns[:num_cols],
                    *GAP_KEYS,
                    *joined_df.columns[num_cols:],
                )
            return (
                transform_light(expand_date(enriched_df))
                if transform_light
                else expand_date(enriched_df)
            )

        return self._route(enrich_light, transform_heavy)

    @property
    def schema(self) -> StructType:
        """The schema of the enriched purchases."""
        return replace(self, heavy_cards=HeavyKeys(("card_id",))).rows().schema

    def by_bucket(
        self,
        transform_light: Callable[[pa.Table], pa.Table],
        schema: StructType,
        transform_heavy: Step,
        required_columns: Collection[str],
        cards: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``rows``, but shuffle non-skewed cards as ``PackedRows`` and call ``transform_light`` per bucket.

        ``transform_light`` must return rows matching ``schema``. It receives only the calendar parts listed in
        ``required_columns``, which are added after the last shuffle. If ``cards`` is given, it receives only
        those cards' purchases.
        """
        add_gaps = build_purchase_gaps(*GAP_KEYS).add_to_bucket
        date_parts = {
            name: part
            for name, part in zip(_DAY_COLUMNS, _DAY_PARTS)
            if name in required_columns
        }

        def process_bucket(
            bucket: pa.Table, card_filter: pa.Table | None = None
        ) -> pa.Table:
            if card_filter is not None:
                bucket = bucket.filter(
                    pc.is_in(bucket["card_id"], card_filter["card_id"].combine_chunks())
                )
            if not len(bucket):
                return to_arrow_schema(schema).empty_table()
            bucket = add_gaps(bucket)
            date_arrays = calendar_parts_from_epoch(
                bucket["purchase_Elapsed"].combine_chunks(), list(date_parts.values())
            )
            return transform_light(
                pa.table(
                    [*bucket.columns, *date_arrays],
                    names=[*bucket.column_names, *date_parts],
                )
            )

        def enrich_light(df: DataFrame) -> DataFrame:
            pruned_df = df.drop("purchase_date")
            buckets = bucket_count(
                self.purchases,
                len(pruned_df.columns) + len(date_parts) + len(self.merchants.columns),
            )
            if self.heavy_merchants is None:
                packed_rows = PackedRows.by_key(
                    self._attach(pruned_df), ["card_id"], buckets
                )
            else:
                lookup = PackedLookup(
                    *_suffix_shared_columns(pruned_df, self.merchants),
                    self.heavy_merchants,
                    "txn_id",
                    buckets,
                )
                packed_rows = lookup.parcels(["card_id"])
            card_filters = (
                []
                if cards is None
                else [PackedRows.by_key(cards.select("card_id"), ["card_id"], buckets)]
            )
            return packed_rows.apply(process_bucket, schema, *card_filters)

        return self._route(enrich_light, transform_heavy)

    def _route(self, enrich_light: Step, transform_heavy: Step) -> DataFrame:
        return self.heavy_cards.route(
            add_elapsed(self.purchases),
            light=enrich_light,
            heavy=lambda df: transform_heavy(
                expand_date(self._attach(build_purchase_gaps(*GAP_KEYS).add_by_day(df)))
            ),
        )

    def _attach(self, df: DataFrame) -> DataFrame:
        if self.heavy_merchants is None:
            return join_merchants(df, broadcast(self.merchants), NO_HEAVY_MERCHANTS)
        return join_merchants(df, self.merchants, self.heavy_merchants)


def plan_enrichment(spark: SparkSession, data_dir: str) -> dict[str, Enrichment]:
    """Build an enrichment plan for each purchase source, based on key skew and the merchant table's size."""
    sources = read_purchase_sources(spark, data_dir)
    raw_merchants = read_table(spark, data_dir, "merchants")

    def detect_skew(key: str) -> list[HeavyKeys]:
        return find_all_heavy_keys(
            [(purchases, [key]) for purchases in sources.values()]
        )

    def detect_merchant_skew() -> list[HeavyKeys | None]:
        return (
            [None] * len(sources)
            if estimate_max_clean_bytes(raw_merchants) <= broadcast_limit(spark)
            else detect_skew("merchant_id")
        )

    merchants = consolidate_merchants(raw_merchants)
    heavy_keys = run_concurrently(
        spark, [partial(detect_skew, "card_id"), detect_merchant_skew]
    )
    return {
        source: Enrichment(sources[source], merchants, *keys)
        for source, *keys in zip(sources, *heavy_keys)
    }


def read_enriched_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read, clean and enrich both purchase tables in ``data_dir`` without materializing the results."""
    return {
        source: enrichment.rows()
        for source, enrichment in plan_enrichment(spark, data_dir).items()
    }


@job
def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    merchant_gap: bool = True,
) -> DataFrame:
    """Write a cleaned table per purchase source, with calendar parts and time gaps, and return their union."""
    sources = read_purchase_sources(spark, data_dir)
    cleaned_dfs = {
        source: clean_purchases(purchases, merchant_gap)
        for source, purchases in sources.items()
    }
    return stack_frames(Output(spark, output).tables(cleaned_dfs), "source")


@job
def enrich_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of cleaned purchases with merchant attributes per source, and return their union."""
    return stack_frames(
        Output(spark, output).tables(read_enriched_sources(spark, data_dir), "zstd"),
        "source",
    )


@job
def enriched_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the enriched purchases as CSV with headers, one directory per source, and read them back.

    An existing export in ``output`` is replaced only after the new one is complete. Files are gzipped
    unless ``compression`` specifies another codec or 'none'.
    """
    folder = Output(spark, output)
    sources = read_enriched_sources(spark, data_dir)

    def export_and_reload(source: str) -> DataFrame:
        replace_csv(sources[source], folder, source, compression)
        return read_csv(spark, folder.path(source), sources[source].schema)

    reloaded_dfs = run_concurrently(
        spark, [partial(export_and_reload, source) for source in sources]
    )
    return stack_frames(dict(zip(sources, reloaded_dfs)), "source")


@job
def transactions_in_time_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write historical purchases with a chronological ``position``, ascending across files in file name order."""
    purchases = read_table(spark, data_dir, "historical_transactions")
    ordered_df = number_rows(purchases, [epoch_seconds("purchase_date"), "txn_id"])
    return Output(spark, output).table(
        "historical", ordered_df.select("txn_id", "position", *PURCHASE_FIELDS)
    )
