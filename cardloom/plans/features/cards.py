"""Feature tables with one row per card. Declined and duplicate purchases are included in the aggregates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardloom.catalog import job
from cardloom.functions.calendar import calendar_parts
from cardloom.operators.rollup import (
    FeatureSpec,
    add_features,
    join_summaries,
    summarise,
    summarise_bucket,
    summarise_heavy_keys,
    summarise_light_keys,
    summary_schema,
)
from cardloom.operators.shares import value_shares
from cardloom.plans.features.recipes import (
    ACTIVATION_PARTS,
    RAW_PURCHASE_RECIPE,
    WIDE_RECIPES,
)
from cardloom.plans.preparation.purchases import plan_enrichment
from cardloom.sources.tables import read_table


def summarise_raw_sources(
    spark: SparkSession,
    data_dir: str,
    cards: DataFrame | None = None,
    recipes: Mapping[str, FeatureSpec] = WIDE_RECIPES,
    packed: bool = True,
) -> dict[str, DataFrame]:
    """Aggregate each raw purchase source by card. If ``cards`` is given, other cards may be omitted.

    Both time gaps and all aggregates share one shuffle by card. ``packed`` shuffles purchases as ``PackedRows``, which
    is much cheaper if all features are used. Otherwise the plan is plain SQL, so Spark can prune unused features.
    """
    enrichments = plan_enrichment(spark, data_dir)

    def summarise_source(source: str, recipe: FeatureSpec) -> DataFrame:
        def summarise_unskewed(df: DataFrame) -> DataFrame:
            filtered = (
                df if cards is None else df.join(cards.select("card_id"), "card_id")
            )
            return summarise_light_keys(filtered, "card_id", recipe)

        enrichment = enrichments[source]
        summarise_skewed = partial(summarise_heavy_keys, key="card_id", recipe=recipe)
        if packed and recipe.suits_buckets(enriched_schema := enrichment.schema):
            bucket_fn = partial(summarise_bucket, "card_id", recipe)
            output_schema = summary_schema("card_id", recipe, enriched_schema)
            return enrichment.by_bucket(
                bucket_fn, output_schema, summarise_skewed, recipe.columns, cards
            )
        return enrichment.rows(summarise_unskewed, summarise_skewed)

    return {
        source: summarise_source(source, recipe) for source, recipe in recipes.items()
    }


def summarise_enriched(purchases: DataFrame, source: str) -> DataFrame:
    """Aggregate already enriched purchases by card, using the wide recipe for ``source`` ('historical' or 'new')."""
    return summarise(purchases, "card_id", WIDE_RECIPES[source])


def build_card_features(
    cards: DataFrame,
    historical: DataFrame,
    new: DataFrame,
    recipes: Mapping[str, FeatureSpec] = WIDE_RECIPES,
    buckets: int | None = None,
) -> DataFrame:
    """Split each card's activation month into date parts and join the summaries of both sources."""
    activation_exprs = calendar_parts(
        "first_active_month", "first_active_month", ACTIVATION_PARTS
    )
    base_df = cards.selectExpr("*", *activation_exprs).drop("first_active_month")
    return join_summaries(
        base_df,
        "card_id",
        [(historical, recipes["historical"]), (new, recipes["new"])],
        buckets,
    )


@job
def card_features(
    spark: SparkSession,
    data_dir: str,
    recipes: Mapping[str, FeatureSpec] = WIDE_RECIPES,
    packed: bool = False,
) -> DataFrame:
    """Build the wide feature table for the training cards, used to train the loyalty models.

    It contains the date parts of the activation month, plus statistics, category shares and modes of the enriched
    historical purchases and new purchases (prefix ``merch_``). To customise the features, pass ``recipes`` keyed by
    'historical' and 'new'. Set ``packed`` when materialising all features.
    """
    cards = read_table(spark, data_dir, "train_cards")
    return build_card_features(
        cards,
        **summarise_raw_sources(spark, data_dir, cards, recipes, packed),
        recipes=recipes,
    )


def add_raw_features(
    cards: DataFrame, data_dir: str, recipe: FeatureSpec = RAW_PURCHASE_RECIPE
) -> DataFrame:
    """Add features aggregated from raw historical purchases to ``cards``."""
    purchases = read_table(cards.sparkSession, data_dir, "historical_transactions")
    return add_features(cards, purchases, "card_id", recipe)


@job
def raw_card_features(
    spark: SparkSession, data_dir: str, recipe: FeatureSpec = RAW_PURCHASE_RECIPE
) -> DataFrame:
    """Build a smaller feature table for the training cards that requires no cleaning or merchant data.

    Used by the exploration jobs and the outlier classifiers. Pass a ``recipe`` to customise the columns, statistics
    or name prefix.
    """
    return add_raw_features(
        read_table(spark, data_dir, "train_cards"), data_dir, recipe
    )


@job
def card_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training card's share of historical purchases per category value, including unexpected values."""
    cards = read_table(spark, data_dir, "train_cards")
    purchases = read_table(spark, data_dir, "historical_transactions")
    return value_shares(cards, purchases, "card_id", list(RAW_PURCHASE_RECIPE.shares))
