"""Tests for quantiles, histograms and correlations, validated against NumPy and exact arithmetic."""

import math
import statistics
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from cardloom.operators import quantiles
from cardloom.operators.correlation import (
    correlation_matrix,
    rank_correlations,
    target_correlations,
)
from cardloom.operators.distributions import (
    density_curves,
    freedman_diaconis_bins,
    histogram,
    scott_bins,
)
from cardloom.operators.quantiles import exact_quantiles, summarise_features
from cardloom.operators.reshape import create_local_frame
from tests.comparison import collect_by_key


def make_long_frame(spark, samples):
    rows = [(name, value) for name, values in samples.items() for value in values]
    return create_local_frame(spark, rows, "feature string, value double")


@pytest.mark.parametrize("sorted_limit", [5, 50_000])
def test_quantiles_are_exact_regardless_of_sort_limit(spark, monkeypatch, sorted_limit):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", sorted_limit)
    rng = np.random.default_rng(0)
    samples = {
        "smooth": rng.lognormal(size=20_000),
        "mostly_one_value": np.where(
            rng.random(9_001) < 0.6, 1.0, rng.normal(size=9_001)
        ),
        "two_halves": np.repeat([-1.0, 4.0], 1_000),
        "few": np.array([1.0, 2.0, 3.0, 10.0]),
        "seven": rng.normal(size=7),
        "one": np.array([0.1]),
    }
    values_df = make_long_frame(spark, samples | {"empty": [None]})
    probabilities = [0, 0.25, 0.5, 0.75, 0.999, 1]
    actual = exact_quantiles(values_df, summarise_features(values_df), probabilities)
    assert actual == {
        name: pytest.approx(np.quantile(samples[name], probabilities), rel=1e-12)
        for name in samples
    }


def test_scott_histograms_match_numpy(spark):
    samples = {
        "by_hand": [1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 5.0, 10.0],
        "constant": [2.0, 2.0],
        "on_edges": [step / 10 for step in range(11)] * 120,
        "long_tail": np.random.default_rng(0).lognormal(0, 2, 3_000),
    }
    values_df = make_long_frame(spark, samples)
    bins = sorted(histogram(values_df, scott_bins(values_df)).collect())
    for name, sample in samples.items():
        counts, edges = np.histogram(sample, bins="scott")
        feature_bins = [row for row in bins if row.feature == name]
        assert [row.rows for row in feature_bins] == counts.tolist()
        assert [row.lower_edge for row in feature_bins] + [
            feature_bins[-1].upper_edge
        ] == edges.tolist()
        assert sum(
            row.density * (row.upper_edge - row.lower_edge) for row in feature_bins
        ) == pytest.approx(1)


def test_freedman_diaconis_bin_counts(spark):
    uniform = [float(number) for number in range(100)]
    values_df = make_long_frame(
        spark,
        {
            "even": uniform,
            "tied": [0.0] * 29 + [5.0],
            "far": [*uniform, 1e9],
            "none": [None],
        },
    )
    bins = freedman_diaconis_bins(values_df, summarise_features(values_df))
    assert {name: bin_spec.count for name, bin_spec in bins.items()} == {
        "even": 5,
        "tied": 5,
        "far": 50,
    }


def test_density_curves_integrate_to_one_and_skip_constant_features(spark):
    values_df = make_long_frame(
        spark,
        {"normal": np.random.default_rng(0).normal(size=500), "constant": [0.1] * 3},
    )
    points = sorted(density_curves(values_df, summarise_features(values_df)).collect())
    assert [(point.feature, point.point) for point in points] == [
        ("normal", index) for index in range(100)
    ]
    assert np.trapezoid(
        [point.density for point in points], [point.x for point in points]
    ) == pytest.approx(1, 1e-3)


def compute_expected_correlation(xs, ys):
    pairs = [
        (Fraction(x), Fraction(y))
        for x, y in zip(xs, ys)
        if math.isfinite(x) and math.isfinite(y)
    ]
    if len({x for x, _ in pairs}) < 2 or len({y for _, y in pairs}) < 2:
        return len(pairs), None
    shifted = [(float(x - pairs[0][0]), float(y - pairs[0][1])) for x, y in pairs]
    return len(pairs), pytest.approx(statistics.correlation(*zip(*shifted)), abs=1e-7)


def test_correlations_drop_non_finite_values_pairwise(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = np.random.default_rng(0)
    base = rng.normal(size=200)
    odd_mask = np.arange(200) % 2 == 1
    columns = {
        "base": base,
        "gappy": np.where(odd_mask, base + rng.normal(size=200), np.nan),
        "infinite": np.where(rng.random(200) < 0.2, np.inf, -base),
        "constant": np.full(200, 0.1),
        "constant_beside_gappy": np.where(odd_mask, 0.3, rng.normal(size=200)),
        "tiny_beside_gappy": np.where(odd_mask, 1e-4 * rng.normal(size=200), 1e9),
        "far_from_zero": 1.5e9 + 100 * base,
        "single": np.where(np.arange(200) == 5, 1.0, np.nan),
        "void": np.full(200, np.nan),
    }
    df = spark.createDataFrame(pa.table(columns))
    actual = {
        (row.col_a, row.col_b): (row.rows, row.corr)
        for row in correlation_matrix(df, list(columns)).collect()
    }
    assert actual == {
        (a, b): compute_expected_correlation(columns[a], columns[b])
        for a in columns
        for b in columns
        if a <= b
    }

    target_corrs = collect_by_key(
        target_correlations(df, list(columns), "gappy"), "feature"
    )
    assert {name: row[1:] for name, row in target_corrs.items()} == {
        name: compute_expected_correlation(column, columns["gappy"])
        for name, column in columns.items()
    }


def test_ranking_puts_nulls_last_and_breaks_near_ties_by_name(spark):
    rows = [("a", None), ("d", 0.5 + 1e-12), ("c", 0.5), ("b", -0.9), ("e", 1.0)]
    ranked_df = rank_correlations(
        create_local_frame(spark, rows, "feature string, corr double")
    )
    assert [
        row.feature for _, row in sorted(collect_by_key(ranked_df, "position").items())
    ] == list("ecdba")
