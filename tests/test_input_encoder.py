"""Tests for imputation and scaling of numeric model inputs."""

import math

import pytest

from cardloom.models.inputs import InputEncoder
from cardloom.operators.reshape import create_local_frame
from tests.comparison import get_physical_plan


def test_numeric_preprocessing_is_vectorised(spark):
    rows = [
        (1, "a", 1.0, 5),
        (2, "b", 3.0, 5),
        (3, "a", None, 5),
        (4, None, math.inf, 5),
        (5, "c", math.nan, 5),
    ]
    cards = create_local_frame(
        spark, [*rows, (6, "d", 1e300, None)], "id int, kind string, x double, n int"
    )
    prepared_df = InputEncoder.fit(
        cards.filter("id < 6"), "id", ["kind"], ["x", "n"]
    ).prepare(cards)
    assert "lambdafunction" not in get_physical_plan(prepared_df)
    _, kind_codes, x, n, na_flags = zip(*sorted(prepared_df.collect()))
    assert x == pytest.approx([-(2**0.5), 2**0.5, 0, 0, 0, 1e30])
    assert (kind_codes, n, na_flags) == (
        (1, 2, 1, 0, 3, 0),
        (0,) * 6,
        (False, False, True, True, True, False),
    )
