"""Tests that results are unchanged when tasks fail midway and are retried with a different row order."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from cardloom.operators.duplicates import find_duplicates
from cardloom.operators.gaps import GapSpec
from cardloom.operators.numbering import number_rows
from cardloom.operators.sampling import add_balancing_draws, sample_rows
from cardloom.operators.skew import find_heavy_keys
from tests.comparison import assert_same_rows
from tests.unreliable import inject_task_retries

OPERATIONS = {
    "numbering": lambda df: number_rows(df, ["time", "id"]),
    "gaps": lambda df: GapSpec({"gap": ["key"]}, "time", "id").add(
        df, find_heavy_keys(df, ["key"])
    ),
    "copies": lambda df: find_duplicates(df, ["key"], "id"),
    "sample": lambda df: sample_rows(df, "id", 1, Fraction(1, 7)),
    "bootstrap": lambda df: add_balancing_draws(df, "id", col("key") == 1, 1),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_results_are_deterministic_under_task_retries(
    spark, as_if_large, no_coalescing, quiet, name
):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 50) AS key", "id * id AS time"
    )
    assert_same_rows(OPERATIONS[name](inject_task_retries(df)), OPERATIONS[name](df))
