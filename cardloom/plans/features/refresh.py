"""Incremental refresh of a stored card feature table. Each purchase is processed only when its batch arrives."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardloom.catalog import job
from cardloom.functions.calendar import month_start
from cardloom.operators.rollup import FeatureSpec, aggregate_features, join_summaries
from cardloom.plans.features.recipes import RAW_PURCHASE_RECIPE
from cardloom.plans.features.totals import CardTotals
from cardloom.sources.filesystem import Folder
from cardloom.sources.outputs import Output
from cardloom.sources.scratch import store
from cardloom.sources.tables import read_table
from cardloom.sources.versioned import KeyedTable, VersionDirectories


class FeatureStore:
    """The ``card_features`` table and the running ``totals`` it is derived from.

    The totals cover every card with a purchase, so late-arriving cards still get their full history.
    """

    def __init__(
        self,
        folder: Folder,
        cards: DataFrame,
        purchases: DataFrame,
        recipe: FeatureSpec = RAW_PURCHASE_RECIPE,
    ):
        """Initialise the store. ``purchases`` is used only for its schema."""
        self.cards, self.recipe = cards, recipe
        self.totals = CardTotals(folder, purchases, recipe)
        schema = self._describe(
            cards, aggregate_features(purchases, "card_id", recipe.features), None
        ).schema
        self.features = KeyedTable(
            folder.spark, folder.path("card_features"), schema, "card_id"
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        """Add a batch of purchases to the totals and upsert the affected cards, setting ``delivery`` to ``label``.

        The totals identify a batch by a fingerprint of its ``txn_id`` values, so the merge is idempotent: retrying
        after a failure, or replaying the batch under any label, never double-counts a purchase.
        """
        if self.features.has(label):
            return
        fingerprint = "{}_{}".format(
            *batch.selectExpr("count(*)", "bit_xor(xxhash64(txn_id))").first()
        )
        self.totals.add(batch, fingerprint)
        affected_cards = store(
            self.cards.join(batch.select("card_id").distinct(), "card_id")
        )
        self.features.upsert(self._features_of(affected_cards, label), label)

    def add_missing_cards(self) -> None:
        """Insert a row for each card missing from the feature table, whether or not it has purchases."""
        missing = store(
            self.cards.join(self.features.read_all_versions(), "card_id", "left_anti")
        )
        if not missing.isEmpty():
            self.features.upsert(
                self._features_of(missing, None),
                f"cards_{self.features.versions.next_number()}",
            )

    def _features_of(self, cards: DataFrame, label: str | None) -> DataFrame:
        return self._describe(cards, self.totals.summary(cards), label)

    def _describe(
        self, cards: DataFrame, summary: DataFrame, label: str | None
    ) -> DataFrame:
        features = join_summaries(cards, "card_id", [(summary, self.recipe)])
        return features.withColumn("delivery", lit(label).cast("string"))


@job
def refresh_card_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly arrived historical purchases into the stored raw card features.

    The first run for an ``output`` backfills the table from all but the latest calendar month, then merges that
    month as an incremental batch. Later runs merge whatever has arrived since. ``refreshed`` flags the cards with a
    purchase in the latest batch.
    """
    folder = Output(spark, output)
    cards = read_table(spark, data_dir, "train_cards")
    purchases = read_table(spark, data_dir, "historical_transactions")
    feature_store = FeatureStore(folder, cards, purchases)
    labels = _plan_batches(
        VersionDirectories(spark, folder.path("deliveries")), purchases
    )
    for prev_label, label in pairwise([None, *labels]):
        feature_store.merge(
            purchases.filter(
                _build_watermark_filter(label) & ~_build_watermark_filter(prev_label)
            ),
            label,
        )
        if label in (labels[0], labels[-1]):
            feature_store.add_missing_cards()
    features = feature_store.features.read().join(cards, "card_id", "left_semi")
    return features.withColumn(
        "refreshed", col("delivery").eqNullSafe(labels[-1])
    ).drop("delivery")


def _plan_batches(batch_log: VersionDirectories, purchases: DataFrame) -> list[str]:
    """Log any new batches and return all batch labels. Logging before the merge lets a restart replay the same rows."""
    if not batch_log.labels():
        latest_month_expr = (
            f"coalesce({month_start('max(purchase_date)')}, DATE '1970-01-01')"
        )
        month, last_id = purchases.selectExpr(
            latest_month_expr, f"coalesce(max(txn_id), {-(2**63)})"
        ).first()
        batch_log.publish(f"through_{last_id}_before_{month}", lambda location: None)
    latest_label = batch_log.labels()[-1]
    last_id = (
        purchases.filter(col("txn_id") > _parse_last_id(latest_label))
        .agg(F.max("txn_id"))
        .first()[0]
    )
    label = f"through_{_parse_last_id(latest_label) if last_id is None else last_id}"
    if label != latest_label:
        batch_log.publish(label, lambda location: None)
    return batch_log.labels()


def _parse_last_id(label: str) -> int:
    return int(label.split("_")[1])


def _build_watermark_filter(label: str | None) -> Column:
    """Build a predicate matching all purchases up to and including the batch with this label."""
    if label is None:
        return lit(False)
    id_filter = col("txn_id") <= _parse_last_id(label)
    month = label.partition("_before_")[2]
    return (
        id_filter & (col("purchase_date") < lit(month).cast("timestamp_ntz"))
        if month
        else id_filter
    )
