"""Outlier labelling, train/validation splitting and class balancing for the train cards."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardloom.catalog import job
from cardloom.models.regression import BOUND_FACTOR
from cardloom.operators.sampling import (
    TRAIN,
    VALIDATION,
    add_balanced_weights,
    add_balancing_draws,
    add_split,
    repeat_rows,
    replicate_rows,
    sample_rows,
)
from cardloom.sources.tables import read_table

# Most scores lie near 0 and a few per cent near -33. The loyalty models and the neural classifier use an
# outlier threshold of -25; the cohort experiment and its three classifiers use -30.
OUTLIER_LIMIT, EXTREME_LIMIT = -25, -30
IS_OUTLIER = f"target < {OUTLIER_LIMIT}"
IS_EXTREME = f"target < {EXTREME_LIMIT}"
OUTLIER, NORMAL = "Outlier", "Normal"
COHORT = f"IF({IS_EXTREME}, '{OUTLIER}', '{NORMAL}')"

# A card is flagged only above this outlier probability, which favours precision over recall.
OUTLIER_CONFIDENCE_THRESHOLD = 0.8

IN_TRAIN = f"split = '{TRAIN}'"
IN_VALIDATION = f"split = '{VALIDATION}'"

# Default seeds for the train/validation split, and for sampling and resampling.
SPLIT_SEED = 238923
SAMPLE_SEED = 281316

EXTRA_OUTLIER_COPIES = 10


def upsample_outliers(cards: DataFrame) -> DataFrame:
    """Add the ``is_outlier`` and ``copy_no`` columns and ten extra copies of each outlier."""
    labelled = cards.withColumn("is_outlier", expr(IS_OUTLIER))
    return replicate_rows(labelled, col("is_outlier"), EXTRA_OUTLIER_COPIES)


@job
def label_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each train card under both outlier thresholds."""
    cards = read_table(spark, data_dir, "train_cards")
    return cards.selectExpr(
        "card_id", "target", f"{IS_OUTLIER} AS is_outlier", f"{COHORT} AS outlier"
    )


@job
def prediction_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of the loyalty score and the bounds applied to model predictions."""
    return read_table(spark, data_dir, "train_cards").selectExpr(
        "min(target) AS target_min",
        "max(target) AS target_max",
        f"{BOUND_FACTOR}D * min(target) AS lower_bound",
        f"{BOUND_FACTOR}D * max(target) AS upper_bound",
    )


@job
def train_validation_split(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Return the train cards with a reproducible random 20% held out. All models share this ``split``."""
    return add_split(read_table(spark, data_dir, "train_cards"), "card_id", seed)


@job
def sample_cards(
    spark: SparkSession,
    data_dir: str,
    share: Fraction = Fraction(1, 50),
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the train cards for quick experiments."""
    return sample_rows(
        read_table(spark, data_dir, "train_cards"), "card_id", seed, share
    )


@job
def replicate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train cards with outliers upsampled 11x to reduce class imbalance."""
    return upsample_outliers(read_table(spark, data_dir, "train_cards"))


@job
def bootstrap_balance(
    spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return the normal train cards and an equal number of outliers sampled with replacement."""
    cards = read_table(spark, data_dir, "train_cards").withColumn("label", expr(COHORT))
    return repeat_rows(
        add_balancing_draws(cards, "card_id", expr(IS_EXTREME), seed), "draws"
    )


@job
def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each train card so that the outlier and normal classes have equal total weight."""
    weighted = add_balanced_weights(
        read_table(spark, data_dir, "train_cards"), expr(IS_EXTREME)
    )
    return weighted.selectExpr("card_id", f"{COHORT} AS label", "weight")
