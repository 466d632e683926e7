"""Outlier detection with a neural classifier trained on the wide card features."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardloom.catalog import job
from cardloom.models.inputs import TrainingSet
from cardloom.models.network import NetworkSettings
from cardloom.models.search import sweep_rates
from cardloom.operators.metrics import classification_metrics
from cardloom.operators.sampling import TRAIN, VALIDATION
from cardloom.plans.model_inputs.labels import (
    OUTLIER_CONFIDENCE_THRESHOLD,
    IN_TRAIN,
    IN_VALIDATION,
    IS_OUTLIER,
    upsample_outliers,
)
from cardloom.plans.model_inputs.preprocessing import (
    fit_encoder,
    materialize_model_cards,
)
from cardloom.sources.outputs import Output
from cardloom.sources.scratch import store_numbers

OUTLIER_NETWORK_SETTINGS = NetworkSettings(
    rounds=3, width=200, depth=2, learning_rate=1e-2, weight_decay=0.8
)


def prepare_upsampled(features: DataFrame) -> tuple[DataFrame, TrainingSet]:
    """Return all cards with their encoded ``inputs``, and the 'train' split with outliers upsampled 11x.

    Upsampling happens after the split, so no copies leak into validation. The encoder is fitted on the
    upsampled rows.
    """
    encoder = fit_encoder(upsample_outliers(features.filter(IN_TRAIN)))
    cards = store_numbers(
        encoder.pack(features).withColumn("is_outlier", expr(IS_OUTLIER))
    )
    upsampled = upsample_outliers(cards.filter(IN_TRAIN))
    key_columns = ["card_id", "copy_no"]
    return cards, TrainingSet.of(
        upsampled,
        key_columns,
        "is_outlier",
        category_sizes=encoder.category_sizes,
        deal=False,
    )


def flag_outliers(
    features: DataFrame,
    output: Output,
    settings: NetworkSettings = OUTLIER_NETWORK_SETTINGS,
) -> DataFrame:
    """Fit the classifier on a table with the schema of ``materialize_model_cards`` and score all its cards."""
    cards, training_set = prepare_upsampled(features)
    if training_set.vary:
        network = settings.fit(training_set)
        losses = {
            TRAIN: network.running_losses,
            VALIDATION: network.losses(_get_validation_examples(cards)),
        }
        output.report("loss_by_epoch", losses)
        scored = network.predict(cards, "probability")
    else:
        scored = cards.withColumn(
            "probability", lit(training_set.labels.maximum or 0.0)
        )

    flagged_expr = f"probability > {OUTLIER_CONFIDENCE_THRESHOLD}D AS flagged"
    flags = output.table(
        "flags",
        scored.selectExpr(
            "card_id", "split", "is_outlier", "probability", flagged_expr
        ),
    )
    metrics = classification_metrics(
        flags.filter(IN_VALIDATION), "is_outlier", "flagged", "split", [VALIDATION]
    )
    output.report("validation", metrics.drop("split").first().asDict())
    return flags


@job
def outlier_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prepared: str | None = None,
) -> DataFrame:
    """Predict each train card's outlier probability and flag those above 80%."""
    return flag_outliers(
        materialize_model_cards(spark, data_dir, prepared=prepared),
        Output(spark, output),
    )


@job
def outlier_network_rate_sweep(
    spark: SparkSession, data_dir: str, prepared: str | None = None
) -> DataFrame:
    """Compute the neural classifier's log loss after one epoch at each learning rate from 0.00001 to 1."""
    cards, training_set = prepare_upsampled(
        materialize_model_cards(spark, data_dir, prepared=prepared)
    )
    if not training_set.labels.count:
        raise ValueError(
            "a sweep needs at least two train cards, one to fit and one to validate on"
        )
    return sweep_rates(
        replace(OUTLIER_NETWORK_SETTINGS, rounds=1),
        training_set,
        _get_validation_examples(cards),
        range(-5, 1),
    )


def _get_validation_examples(cards: DataFrame) -> DataFrame:
    return cards.filter(IN_VALIDATION).selectExpr(
        "double(is_outlier) AS label", "inputs"
    )
