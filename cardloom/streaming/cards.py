"""Streaming jobs that update card features from purchases and predict loyalty scores for incoming cards."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardloom.catalog import job
from cardloom.models.regression import RegressionModel
from cardloom.operators.reshape import create_local_frame
from cardloom.operators.rollup import FeatureSpec, aggregate_features, finalise_features
from cardloom.operators.skew import prefilter_by_keys
from cardloom.operators.tasks import run_concurrently, short_rows
from cardloom.plans.features.cards import build_card_features, summarise_raw_sources
from cardloom.plans.features.recipes import RAW_PURCHASE_RECIPE, WIDE_RECIPES
from cardloom.plans.features.totals import CardTotals
from cardloom.plans.loyalty.experiment import Experiment
from cardloom.plans.loyalty.prediction import LOYALTY_TREES
from cardloom.plans.model_inputs.labels import train_validation_split
from cardloom.plans.model_inputs.preprocessing import materialize_model_inputs
from cardloom.sources.outputs import Output
from cardloom.sources.scratch import store, store_numbers
from cardloom.sources.tables import read_table
from cardloom.sources.versioned import AppendTable, KeyedTable, VersionDirectories
from cardloom.streaming.arrivals import read_table_stream, run_stream, materialize_batch


@job
def stream_card_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: FeatureSpec = RAW_PURCHASE_RECIPE,
) -> DataFrame:
    """Incrementally update raw card features from a stream of historical purchases, with exact distinct counts.

    Each micro-batch is merged into the persisted ``CardTotals``, and the affected cards are upserted. Executors
    hold no state between batches, and counting for a hot card is distributed across all tasks.
    """
    output_folder = Output(spark, output)
    purchases = read_table_stream(spark, data_dir, "historical_transactions")
    empty_purchases = create_local_frame(spark, [], purchases.schema)
    totals = CardTotals(output_folder, empty_purchases, recipe)
    schema = aggregate_features(empty_purchases, "card_id", recipe.features).schema
    table = KeyedTable(spark, output_folder.path("card_features"), schema, "card_id")
    unused_columns = set(purchases.columns) - {
        "card_id",
        *(feature.column for feature in recipe.features),
    }

    def upsert_card_features(batch_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            return
        new_purchases = materialize_batch(spark, batch_df.drop(*unused_columns))
        totals.add(new_purchases, batch_label)
        summary = totals.summary(store(new_purchases.select("card_id").distinct()))
        table.upsert(
            summary.selectExpr("card_id", *finalise_features(summary, recipe)),
            batch_label,
        )

    run_stream(purchases, output_folder, upsert_card_features)
    return table.read()


def prefilter_summaries(
    cards: DataFrame, summaries: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Prefilter each summary to ``cards`` so the join avoids shuffling it in full. A few other cards may remain."""
    return {
        source: prefilter_by_keys(df, cards, "card_id")
        for source, df in summaries.items()
    }


def score_card_stream(
    cards: DataFrame,
    summaries: Mapping[str, DataFrame],
    model: RegressionModel,
    output: Output,
) -> DataFrame:
    """Score a stream of cards using a fitted model and the persisted purchase summaries of all cards."""
    table = AppendTable(
        output.spark,
        output.path("scores"),
        StructType.fromDDL("card_id string, prediction double"),
    )

    def append_scores(batch_df: DataFrame, batch_label: str) -> None:
        batch_summaries = prefilter_summaries(batch_df, summaries)
        with short_rows(output.spark):
            table.append(
                model.score(build_card_features(batch_df, **batch_summaries)).select(
                    *table.schema.names
                ),
                batch_label,
            )

    run_stream(cards, output, append_scores)
    return table.read()


@job
def stream_score_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a stream of test cards, adding the batch-scored ``batch_prediction`` for comparison.

    The loyalty model is fitted and saved before the stream starts, unless ``output`` already contains one. The
    purchase summaries of all cards are saved with the model, so later runs do not need to read the purchases.
    """
    output_folder = Output(spark, output)

    def fit_and_save_model(version_dir: str) -> None:
        artifact_folder = Output(spark, version_dir)
        lazy_summaries = summarise_raw_sources(spark, data_dir)
        write_tasks = [
            partial(store_numbers, df, artifact_folder.path(source))
            for source, df in lazy_summaries.items()
        ]
        cards, *saved_summaries = run_concurrently(
            spark, [partial(train_validation_split, spark, data_dir), *write_tasks]
        )
        features = materialize_model_inputs(
            cards,
            prefilter_summaries(cards, dict(zip(lazy_summaries, saved_summaries))),
        )
        Experiment.from_features(features).fit_and_save(LOYALTY_TREES, artifact_folder)

    model_versions = VersionDirectories(spark, output_folder.path("fit"))
    if not model_versions.finished():
        model_versions.publish("loyalty", fit_and_save_model)
    model = RegressionModel.load(spark, f"{model_versions.latest()}/model")
    summaries = {
        source: spark.read.parquet(f"{model_versions.latest()}/{source}")
        for source in WIDE_RECIPES
    }

    stream_scores = score_card_stream(
        read_table_stream(spark, data_dir, "test_cards"),
        summaries,
        model,
        output_folder,
    )
    all_cards = read_table(spark, data_dir, "test_cards")
    batch_scores = model.score(
        build_card_features(all_cards, **prefilter_summaries(all_cards, summaries)),
        "batch_prediction",
    )
    return stream_scores.join(
        store_numbers(batch_scores.select("card_id", "batch_prediction")), "card_id"
    )
