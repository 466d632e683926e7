"""Wide features with share columns inferred from the data, so that new years and category codes are included."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardloom.catalog import job
from cardloom.functions.numbers import number_array
from cardloom.functions.text import sql_literals
from cardloom.operators.reshape import count_values
from cardloom.operators.rollup import FeatureSpec
from cardloom.operators.tasks import run_concurrently
from cardloom.plans.features.recipes import WIDE_RECIPES
from cardloom.plans.features.stages import PreparationPipeline
from cardloom.sources.tables import table_locations

# Column names are case-insensitive. Values matching this pattern cannot differ only by case, so they never collide.
_NAME_SAFE_VALUE_PATTERN = re.compile(r"[A-Z0-9][a-z0-9]{0,30}")


def with_observed_shares(recipe: FeatureSpec, events: DataFrame) -> FeatureSpec:
    """Return a copy of ``recipe`` with a share feature for every value of its share columns found in ``events``.

    Each value becomes a column, so all are collected to the driver. Strings unsafe for column names are hashed.
    """
    dtypes = dict(events.dtypes)
    shares = {column: [] for column in recipe.shares}
    for column, value, _ in count_values(events, list(shares)).collect():
        shares[column].append(value[dtypes[column]])
    string_values = {
        value
        for values in shares.values()
        for value in values
        if isinstance(value, str)
    }
    unsafe_values = (
        text for text in string_values if not _NAME_SAFE_VALUE_PATTERN.fullmatch(text)
    )
    labels = {
        text: f"x{hashlib.sha256(text.encode()).hexdigest()[:32]}"
        for text in unsafe_values
    }
    return replace(
        recipe,
        shares={column: sorted(values) for column, values in shares.items()},
        labels=labels,
    )


@job
def discovered_share_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write wide features for all cards with a share column per observed value, and return the shares in long format.

    The result has one row per ``dataset``, card and ``feature``. Its feature names use the original, unhashed values.
    This job runs the same stages as ``process_data`` and resumes in the same way.
    """
    pipeline = PreparationPipeline(spark, table_locations(data_dir), output).enrich()
    discovery_tasks = [
        partial(
            with_observed_shares, recipe, pipeline.tables[f"{source}_enriched"].rows
        )
        for source, recipe in WIDE_RECIPES.items()
    ]
    recipes = dict(zip(WIDE_RECIPES, run_concurrently(spark, discovery_tasks)))
    share_columns = [
        feat.name
        for recipe in recipes.values()
        for feat in recipe.features
        if feat.statistic == "ratio"
    ]
    display_names = [
        f"{recipe.prefix}{column}_{value}_ratio"
        for recipe in recipes.values()
        for column, values in recipe.shares.items()
        for value in values
    ]
    cards = pipeline.describe(recipes).features()
    shares = cards.selectExpr(
        "dataset",
        "card_id",
        f"posexplode({number_array(share_columns)}) AS (place, ratio)",
    )
    feature_expr = f"string(array({sql_literals(display_names)})[place]) AS feature"
    return shares.selectExpr(
        "dataset", "card_id", feature_expr, "double(ratio) AS ratio"
    )
