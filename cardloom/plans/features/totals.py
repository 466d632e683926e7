"""Persisted per-card aggregates, updated incrementally from purchases and used to compute features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cardloom.functions.text import quoted
from cardloom.operators.reshape import replace_nan_with_null
from cardloom.operators.rollup import FeatureSpec, summarise
from cardloom.operators.skew import Step, find_heavy_keys, find_heavy_keys_from_counts
from cardloom.operators.tallies import (
    EVENT_COUNT_COLUMN,
    merge_partial_aggregates,
    split_feature_spec,
    features_from_partial_aggregates,
    compute_partial_aggregates,
)
from cardloom.operators.tasks import run_concurrently
from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import store
from cardloom.sources.versioned import CountTable, KeyedTable


class CardTotals:
    """Per-card aggregate state, stored in a folder as the ``tallies`` and ``combinations`` tables.

    Row size in both tables is independent of a card's purchase count. ``tallies`` holds partial aggregates.
    ``combinations`` counts a card's purchases grouped by all columns that partial aggregates cannot summarise.
    This needs at most one row per purchase, whereas a count per column and value would need several.
    """

    def __init__(self, folder: Folder, purchases: DataFrame, recipe: FeatureSpec):
        """Open the tables in ``folder``. ``purchases`` is used only to derive their schemas."""
        if folder.matching("value_counts") or folder.matching("checkpoint/state/0"):
            raise ValueError(
                f"{folder.location} holds totals in an earlier layout; start in a new folder"
            )
        self._tallied, self._counted = split_feature_spec(recipe)
        spark = folder.spark
        self.tallies = KeyedTable(
            spark, folder.path("tallies"), self._tally(purchases).schema, "card_id"
        )
        self.combinations = CountTable(
            spark, folder.path("combinations"), self._count(purchases).schema, "card_id"
        )

    def add(self, purchases: DataFrame, batch_label: str) -> None:
        """Merge the purchases into both tables, skipping any table that has already applied ``batch_label``."""
        heavy_keys = find_heavy_keys(purchases, ["card_id"])

        def aggregate_by_card(aggregate: Step) -> DataFrame:
            # Purchases of a non-skewed card rarely share a file, so map-side aggregation would only widen the rows.
            return heavy_keys.route(
                purchases, lambda df: aggregate(df.repartition("card_id")), aggregate
            )

        def upsert_partial_aggregates() -> None:
            aggregates = aggregate_by_card(self._tally)
            if self.tallies.versions.finished():
                incoming = store(aggregates)
                existing = self.tallies.read(
                    restrict=lambda df: df.join(incoming, "card_id", "left_semi")
                )
                aggregates = merge_partial_aggregates(
                    existing, incoming, "card_id", self._tallied
                )
            self.tallies.upsert(aggregates, batch_label)

        def upsert_combination_counts() -> None:
            self.combinations.upsert(
                aggregate_by_card(self._count).sortWithinPartitions("card_id"),
                batch_label,
            )

        run_concurrently(
            purchases.sparkSession,
            [upsert_partial_aggregates, upsert_combination_counts],
        )

    def summary(self, cards: DataFrame) -> DataFrame:
        """Return features for the ``cards`` that have purchases, matching ``summarise`` on all purchases so far."""
        card_ids = cards.select("card_id")
        aggregates = self.tallies.read(
            restrict=lambda df: df.join(card_ids, "card_id", "left_semi")
        )
        summary = features_from_partial_aggregates(aggregates, "card_id", self._tallied)
        if not self._counted.features:
            return summary
        heavy_keys = find_heavy_keys_from_counts(
            aggregates.selectExpr("card_id", f"{EVENT_COUNT_COLUMN} AS count"),
            ["card_id"],
        )
        counts = self.combinations.read_all_versions()
        return summary.join(
            summarise(
                counts, "card_id", self._counted, heavy_keys, card_ids, times="rows"
            ),
            "card_id",
            "left",
        )

    def _tally(self, purchases: DataFrame) -> DataFrame:
        return compute_partial_aggregates(purchases, "card_id", self._tallied)

    def _count(self, purchases: DataFrame) -> DataFrame:
        group_columns = dict.fromkeys(
            ["card_id", *(feature.column for feature in self._counted.features)]
        )
        return (
            replace_nan_with_null(purchases)
            .groupBy(*map(quoted, group_columns))
            .agg(count("*").alias("rows"))
        )
