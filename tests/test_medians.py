"""Tests for exact medians on wide tables."""

import numpy as np
import pyarrow as pa
import pytest

from cardloom.operators import quantiles
from cardloom.operators.imputation import summarise_columns


@pytest.mark.parametrize("likely_range", [[0.48, 0.52], [0.1, 0.2]])
def test_medians_are_exact_even_outside_sampled_bounds(
    spark, monkeypatch, likely_range
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 20)
    monkeypatch.setattr(quantiles, "_LIKELY_RANGE", likely_range)
    rng = np.random.default_rng(0)
    columns = {
        "smooth": rng.lognormal(size=2_000),
        "ties": np.where(rng.random(2_000) < 0.6, 1.0, rng.normal(size=2_000)),
        "two_halves": np.repeat([-1.0, 4.0], 1_000),
        "tie_below": np.append(np.zeros(1_010), rng.random(990)),
        "gaps": np.append([np.nan, np.inf, -np.inf] * 333, rng.normal(size=1_001)),
        "one": np.append(np.full(1_999, np.nan), 7.0),
    }
    df = spark.createDataFrame(pa.table(columns | {"empty": np.full(2_000, np.nan)}))
    medians = quantiles.exact_medians(df, summarise_columns(df, df.columns))
    assert medians == {
        name: pytest.approx(np.median(x[np.isfinite(x)]), rel=1e-12)
        for name, x in columns.items()
    }
