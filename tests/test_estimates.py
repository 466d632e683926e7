"""Tests that sketch estimates stay within their stated error bounds."""

import numpy as np
import pytest

from cardloom.plans.exploration.estimates import (
    approx_card_distinct_counts,
    approx_common_amounts,
    approx_feature_quartiles,
    approx_key_counts,
)
from cardloom.plans.model_inputs.columns import CONTINUOUS_INPUTS
from tests.awkward_data import write_tables
from tests.comparison import run_reference_query, collect_by_key, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_per_card(spark, data_dir):
    estimates = (
        approx_card_distinct_counts(spark, data_dir).toArrow().sort_by("card_id")
    )
    exact = run_reference_query("raw_card_features", data_dir).sort_by("card_id")
    assert estimates["card_id"].equals(exact["card_id"])
    for column in estimates.column_names[1:]:
        approx_counts = estimates[column].to_numpy()
        exact_counts = exact[column].to_numpy()
        assert np.all(
            np.abs(approx_counts - exact_counts) <= np.maximum(2, 0.1 * exact_counts)
        )
        assert np.array_equal(approx_counts == 0, exact_counts == 0)


def test_key_counts_per_month_and_overall(spark, data_dir):
    exact = run_sql(
        """SELECT source, period, count(*) AS purchases, count(DISTINCT card_id) AS cards,
                  count(DISTINCT merchant_id) AS merchant_ids,
                  count(DISTINCT (card_id, merchant_id)) FILTER (merchant_id IS NOT NULL) AS pairs
           FROM (SELECT *, unnest([strftime(purchase_date, '%Y-%m'), 'all']) AS period
                 FROM (SELECT 'historical' AS source, * FROM historical_transactions
                       UNION ALL SELECT 'new', * FROM new_merchant_transactions))
           GROUP BY ALL""",
        data_dir,
    ).to_pylist()
    estimates = {
        (row.source, row.period): row
        for row in approx_key_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for counts in exact:
        estimate = estimates[counts["source"], counts["period"]]
        assert estimate.purchases == counts["purchases"]
        for column in ("cards", "merchant_ids", "pairs"):
            assert estimate[column] == pytest.approx(counts[column], rel=0.05, abs=2)


def test_common_amounts(spark, data_dir):
    query = "SELECT purchase_amount, count(*) FROM historical_transactions WHERE isfinite(purchase_amount) GROUP BY 1"
    exact = dict(zip(*run_sql(query, data_dir).to_pydict().values()))
    total = sum(exact.values())
    estimates = collect_by_key(
        approx_common_amounts(spark, data_dir), "purchase_amount"
    )
    assert {
        amount for amount, count in exact.items() if count > 0.002 * total
    } <= estimates.keys()
    for amount, row in estimates.items():
        assert exact[amount] >= 0.001 * total >= abs(row.purchases - exact[amount])


def test_common_amounts_with_empty_input(spark, tmp_path):
    assert approx_common_amounts(spark, write_tables(tmp_path)).collect() == []


def test_quartiles_are_observed_values_within_rank_error(spark, small_dir):
    features = run_reference_query("card_features", small_dir)
    quartiles = approx_feature_quartiles(spark, small_dir).collect()
    assert sorted(row[:2] for row in quartiles) == [
        (n, p) for n in sorted(CONTINUOUS_INPUTS) for p in (25, 50, 75)
    ]
    for feature, percentile, card_count, value in quartiles:
        values = features[feature].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        ranks = 1 + np.flatnonzero(np.isclose(values, value, rtol=1e-9, atol=1e-9))
        assert card_count == len(values)
        assert (
            np.abs(ranks - card_count * percentile / 100).min()
            <= 0.001 * card_count + 1
        )
