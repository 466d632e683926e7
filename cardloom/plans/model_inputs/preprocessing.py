"""Imputation, encoding and scaling of card features. Test cards never leak into statistics fitted on train cards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardloom.catalog import job
from cardloom.functions.calendar import calendar_parts
from cardloom.functions.text import sql_literals
from cardloom.models.inputs import InputEncoder
from cardloom.operators.encoding import Vocabulary
from cardloom.operators.imputation import (
    MedianImputer,
    column_means,
    fill_missing,
    standardize,
    summarise_columns,
)
from cardloom.operators.reshape import (
    select_columns,
    melt_numbers,
    melt_values,
    numeric_columns,
    replace_columns,
    union_all,
)
from cardloom.operators.rollup import FeatureSpec, add_features
from cardloom.operators.sampling import add_split
from cardloom.operators.tasks import run_concurrently, short_rows
from cardloom.plans.features.cards import (
    add_raw_features,
    build_card_features,
    raw_card_features,
    summarise_raw_sources,
)
from cardloom.plans.features.recipes import (
    MERCHANT_MEASURES,
    RAW_CATEGORICAL,
    RAW_CONTINUOUS,
)
from cardloom.plans.features.stages import PreparationPipeline
from cardloom.plans.model_inputs.columns import CATEGORICAL_INPUTS, CONTINUOUS_INPUTS
from cardloom.plans.model_inputs.labels import (
    IN_TRAIN,
    SPLIT_SEED,
    train_validation_split,
)
from cardloom.plans.preparation.merchants import read_clean_merchants
from cardloom.plans.preparation.purchases import join_merchants
from cardloom.sources.scratch import store, store_numbers
from cardloom.sources.tables import read_all_cards, read_table, table_locations

TEST = "test"
MODEL_COLUMNS = ("card_id", "split", "target", *CATEGORICAL_INPUTS, *CONTINUOUS_INPUTS)

# Defaults for test cards with no activation month, chosen as common values for recent cards.
ACTIVATION_FILL_VALUES = {
    "first_active_monthYear": 2017,
    "first_active_monthMonth": 12,
    "first_active_monthWeek": 44,
}

_MERCHANT_STD_RECIPE = FeatureSpec(
    statistics=dict.fromkeys(MERCHANT_MEASURES, ("std",))
)


def materialize_model_cards(
    spark: SparkSession,
    data_dir: str,
    with_test: bool = False,
    prepared: str | None = None,
) -> DataFrame:
    """Return ``card_id``, ``split``, ``target`` and the unprocessed model inputs. Test cards have the split 'test'.

    ``prepared`` is an output folder of ``process_data``. If its stages are up to date, no purchases are read.
    """
    if prepared:
        stage_tables = (
            PreparationPipeline(spark, table_locations(data_dir), prepared).run().tables
        )
        cards = add_split(stage_tables["train_features"].rows, "card_id", SPLIT_SEED)
        test_cards = stage_tables["test_features"].rows.withColumn("split", lit(TEST))
        return select_columns(
            union_all([cards, test_cards]) if with_test else cards, MODEL_COLUMNS
        )
    card_subset = None if with_test else read_table(spark, data_dir, "train_cards")
    cards, summaries = run_concurrently(
        spark,
        [
            lambda: train_validation_split(spark, data_dir),
            lambda: summarise_raw_sources(spark, data_dir, card_subset),
        ],
    )
    if with_test:
        cards = union_all(
            [
                cards,
                read_table(spark, data_dir, "test_cards").withColumn(
                    "split", lit(TEST)
                ),
            ]
        )
    return materialize_model_inputs(cards, summaries)


def materialize_model_inputs(
    cards: DataFrame, summaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Materialize ``MODEL_COLUMNS`` from the given purchase summaries for cards that already have a ``split``."""
    return store_numbers(
        select_columns(build_card_features(cards, **summaries), MODEL_COLUMNS)
    )


def fit_encoder(cards: DataFrame) -> InputEncoder:
    """Fit the imputation, categorical encoding and scaling of the model inputs on ``cards``."""
    with short_rows(cards.sparkSession):
        return InputEncoder.fit(cards, "card_id", CATEGORICAL_INPUTS, CONTINUOUS_INPUTS)


@job
def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, encoded and scaled model inputs of all cards, with missing-value indicators.

    Preprocessing is fitted on the 'train' split. These are the loyalty models' inputs as named columns,
    for inspection or for fitting a model elsewhere.
    """
    cards = materialize_model_cards(spark, data_dir, with_test=True)
    return fit_encoder(cards.filter(IN_TRAIN)).prepare(cards)


def impute_test_features(cards: DataFrame) -> DataFrame:
    """Impute activation date parts with constants, and merchant standard deviations with their means in ``cards``."""
    std_columns = [feature.name for feature in _MERCHANT_STD_RECIPE.features]
    return fill_missing(
        cards.fillna(ACTIVATION_FILL_VALUES),
        column_means(cards, std_columns, default=None),
    )


@job
def fill_test_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test cards' activation date parts and merchant standard deviations, imputed for a submission."""
    activation_parts = calendar_parts(
        "first_active_month", "first_active_month", ["Year", "Month", "Week"]
    )
    cards = read_table(spark, data_dir, "test_cards").selectExpr(
        "card_id", *activation_parts
    )
    purchases = read_table(spark, data_dir, "historical_transactions")
    enriched = join_merchants(purchases, read_clean_merchants(spark, data_dir))
    return impute_test_features(
        store(add_features(cards, enriched, "card_id", _MERCHANT_STD_RECIPE))
    )


@job
def train_test_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing train and test values, and test cards with an unseen category, for each wide feature."""
    cards = store(
        build_card_features(
            read_all_cards(spark, data_dir), **summarise_raw_sources(spark, data_dir)
        )
    )
    feature_columns = [
        name for name in cards.columns if name not in ("dataset", "card_id", "target")
    ]
    continuous_columns = [
        name for name in feature_columns if name not in CATEGORICAL_INPUTS
    ]

    continuous_counts = (
        melt_numbers(cards, continuous_columns, ["dataset"])
        .filter("value IS NULL")
        .selectExpr(
            "feature",
            "bigint(dataset = 'train') AS train_missing",
            "bigint(dataset = 'test') AS test_missing",
        )
    )
    categorical_counts = (
        melt_values(cards, CATEGORICAL_INPUTS, ["dataset"])
        .groupBy("column_name", "value")
        .agg(
            expr("count_if(dataset = 'train') AS train"),
            expr("count_if(dataset = 'test') AS test"),
        )
        .selectExpr(
            "column_name AS feature",
            "IF(value IS NULL, train, 0) AS train_missing",
            "IF(value IS NULL, test, 0) AS test_missing",
            "IF(value IS NOT NULL AND train = 0, test, 0) AS test_unseen",
        )
    )
    zero_counts = spark.sql(
        f"SELECT explode(array({sql_literals(feature_columns)})) AS feature"
    ).selectExpr(
        "feature",
        "0L AS train_missing",
        "0L AS test_missing",
        f"IF(feature IN ({sql_literals(CATEGORICAL_INPUTS)}), 0L, NULL) AS test_unseen",
    )
    return (
        union_all([continuous_counts, categorical_counts, zero_counts])
        .groupBy("feature")
        .agg(
            expr("sum(train_missing) AS train_missing"),
            expr("sum(test_missing) AS test_missing"),
            expr(
                "sum(train_missing) = 0 AND sum(test_missing) > 0 AS gaps_only_in_test"
            ),
            expr("sum(test_unseen) AS test_unseen"),
        )
    )


def get_numeric_input_columns(raw_features: DataFrame) -> list[str]:
    """Return the outlier classifiers' input columns: every numeric raw feature except ``target``."""
    return numeric_columns(raw_features, excluding=["target"])


@job
def impute_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train cards' numeric raw features as doubles, imputing missing values with the column mean."""
    features = raw_card_features(spark, data_dir)
    input_columns = get_numeric_input_columns(features)
    cards = store(features.select("card_id", *input_columns))
    return fill_missing(cards, column_means(cards, input_columns))


@job
def impute_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the continuous raw features of all cards with the train cards' medians.

    Every nullable feature gets a ``_na`` indicator, which stays false if no train card is missing that feature.
    """
    cards, train = _materialize_raw_features(spark, data_dir, RAW_CONTINUOUS)
    imputed = MedianImputer.fit(train, RAW_CONTINUOUS).apply(cards)
    indicator_columns = [
        f"{name}_na"
        for name in RAW_CONTINUOUS
        if not name.endswith(("_sum", "_count", "_nunique"))
    ]
    imputed = replace_columns(
        imputed,
        {name: "FALSE" for name in indicator_columns if name not in imputed.columns},
    )
    return select_columns(imputed, [*cards.columns, *indicator_columns])


@job
def encode_card_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-encode the categorical raw features of all cards. Nulls and values unseen in train cards map to 0."""
    cards, train = _materialize_raw_features(spark, data_dir, RAW_CATEGORICAL)
    return Vocabulary.fit(train, RAW_CATEGORICAL).encode(cards, "card_id")


@job
def standardize_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the continuous raw features of all cards using the train cards' statistics."""
    cards, train = _materialize_raw_features(spark, data_dir, RAW_CONTINUOUS)
    return standardize(cards, summarise_columns(train, RAW_CONTINUOUS))


def _materialize_raw_features(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Materialize the selected raw features and return them for all cards and for the train cards only."""
    features = add_raw_features(read_all_cards(spark, data_dir), data_dir)
    cards = store(select_columns(features, ["dataset", "card_id", *columns]))
    return cards, cards.filter("dataset = 'train'")
