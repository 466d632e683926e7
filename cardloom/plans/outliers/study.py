"""Comparison of three outlier classifiers fitted on raw card features with the same train/validation split."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cardloom.catalog import job
from cardloom.functions.numbers import filled_array
from cardloom.models.classifiers import DecisionTree, fit_logistic, fit_svm
from cardloom.models.inputs import TrainingSet
from cardloom.operators.imputation import column_means
from cardloom.operators.metrics import classification_metrics
from cardloom.operators.reshape import stack_frames
from cardloom.operators.sampling import (
    TRAIN,
    VALIDATION,
    add_balanced_weights,
    add_balancing_draws,
)
from cardloom.operators.tasks import run_concurrently
from cardloom.plans.exploration.correlations import compare_cohort_correlations
from cardloom.plans.features.cards import add_raw_features
from cardloom.plans.model_inputs.labels import (
    COHORT,
    IN_TRAIN,
    IN_VALIDATION,
    IS_EXTREME,
    NORMAL,
    OUTLIER,
    SAMPLE_SEED,
    train_validation_split,
)
from cardloom.plans.model_inputs.preprocessing import get_numeric_input_columns
from cardloom.sources.outputs import Output
from cardloom.sources.scratch import store

TREE_DEPTH = 9
LOGISTIC_PENALTY = 0.01


class OutlierExperiment:
    """Fits and evaluates outlier classifiers on the train cards' materialized raw features and ``split``.

    Each classifier method returns the scored cards and reports its metrics on both splits to ``output``.
    The ``copies`` column is a card's sample weight in those metrics.
    """

    def __init__(self, cards: DataFrame, output: Output):
        self.cards = cards
        self.output = output
        self.inputs = get_numeric_input_columns(cards)

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, output: str | None = None
    ) -> OutlierExperiment:
        """Create an experiment with features built from the tables in ``data_dir``."""
        cards = add_raw_features(train_validation_split(spark, data_dir), data_dir)
        return cls(store(cards), Output(spark, output))

    def tree(self) -> DataFrame:
        """Fit an unweighted decision tree. The score is the fraction of outliers in the card's leaf."""
        cards = self._mean_filled(self.cards)
        tree = DecisionTree.fit(
            TrainingSet.of(cards.filter(IN_TRAIN), ["card_id"], IS_EXTREME), TREE_DEPTH
        )
        return self._assess("tree", tree.score(cards), cut=0.5)

    def svm(self) -> DataFrame:
        """Fit a linear support vector classifier with balanced class weights."""
        cards = self._mean_filled(self.cards)
        weighted = add_balanced_weights(cards.filter(IN_TRAIN), expr(IS_EXTREME))
        model = fit_svm(
            TrainingSet.of(weighted, ["card_id"], IS_EXTREME, weight="weight")
        )
        self.output.report("svm_fit", {"iterations": model.iterations})
        return self._assess("svm", model.margin(cards), cut=0.0)

    def logistic(self) -> DataFrame:
        """Fit a logistic regression with the training outliers resampled to match the number of normal cards.

        A card sampled several times is one row weighted by its draw count, giving the same fit on half the rows.
        """
        train = store(
            add_balancing_draws(
                self.cards.filter(IN_TRAIN), "card_id", expr(IS_EXTREME), SAMPLE_SEED
            )
        )
        class_sizes = dict(train.groupBy(expr(COHORT)).agg(F.sum("draws")).collect())
        self.output.report("logistic_class_sizes", class_sizes)
        if NORMAL not in class_sizes:
            train = train.withColumn("draws", lit(1))

        train = self._mean_filled(train, weight="draws")
        validation = self._mean_filled(
            self.cards.filter(IN_VALIDATION).withColumn("draws", lit(1))
        )
        training_set = TrainingSet.of(
            train.filter("draws > 0"), ["card_id"], IS_EXTREME, weight="draws"
        )
        model = fit_logistic(training_set, LOGISTIC_PENALTY)
        self.output.report("logistic_fit", {"iterations": model.iterations})
        scored = model.probability(train.unionByName(validation))
        return self._assess("logistic", scored, cut=0.5, copies="draws")

    def _mean_filled(self, cards: DataFrame, weight: str = "1") -> DataFrame:
        return cards.withColumn(
            "inputs", expr(filled_array(column_means(cards, self.inputs, weight)))
        )

    def _assess(
        self, model_name: str, scored: DataFrame, cut: float, copies: str = "1"
    ) -> DataFrame:
        columns = ["card_id", "split", f"{COHORT} AS label", "score"]
        prediction_expr = f"IF(score > {cut}, '{OUTLIER}', '{NORMAL}') AS prediction"
        cards = self.output.table(
            f"{model_name}_scores",
            scored.selectExpr(*columns, prediction_expr, f"{copies} AS copies"),
        )
        self.output.report(
            f"{model_name}_quality",
            [row.asDict() for row in sorted(compute_metrics_by_split(cards).collect())],
        )
        return cards


def compute_metrics_by_split(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, accuracy, and outlier precision and recall for each split of the scored cards."""
    actual = f"label = '{OUTLIER}'"
    predicted = f"prediction = '{OUTLIER}'"
    return classification_metrics(
        scored, actual, predicted, "split", [TRAIN, VALIDATION], weight="copies"
    )


@job
def outlier_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each train card by the fraction of outliers in its leaf of a single unweighted decision tree.

    This is the baseline for the two classifiers that correct for class imbalance.
    """
    return OutlierExperiment.from_tables(spark, data_dir, output).tree().drop("copies")


@job
def outlier_svm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each train card by its signed margin under a linear SVM fitted with balanced class weights."""
    return OutlierExperiment.from_tables(spark, data_dir, output).svm().drop("copies")


@job
def outlier_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each train card with a logistic regression fitted on a class-balanced resample.

    The score ranks cards well, but it is uncalibrated and overestimates the true outlier probability.
    """
    return (
        OutlierExperiment.from_tables(spark, data_dir, output).logistic().drop("copies")
    )


@job
def outlier_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full experiment: write the cohort correlations, fit all three classifiers and compare them."""
    experiment = OutlierExperiment.from_tables(spark, data_dir, output)
    model_tasks = {
        "tree": experiment.tree,
        "svm": experiment.svm,
        "logistic": experiment.logistic,
    }
    write_correlations = partial(
        experiment.output.table,
        "cohort_correlations",
        compare_cohort_correlations(experiment.cards),
    )
    scores_by_model = dict(
        zip(
            model_tasks,
            run_concurrently(spark, [*model_tasks.values(), write_correlations]),
        )
    )

    metrics = stack_frames(
        {
            name: compute_metrics_by_split(scored)
            for name, scored in scores_by_model.items()
        },
        "model",
    )
    split_sizes = dict(experiment.cards.groupBy("split").count().collect())
    card_count_expr = f"bigint(IF({IN_TRAIN}, {split_sizes.get(TRAIN, 0)}, {split_sizes.get(VALIDATION, 0)})) AS cards"
    return experiment.output.table(
        "comparison",
        metrics.selectExpr(
            "model", "split", card_count_expr, "* EXCEPT (model, split)"
        ),
    )
