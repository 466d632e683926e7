"""End-to-end tests of model job output invariants, using raw tables with edge-case rows."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from cardloom.catalog import all_jobs
from tests.awkward_data import make_edge_case_tables
from tests.comparison import run_reference_query

TARGETS = {
    card["card_id"]: card["target"] for card in make_edge_case_tables()["train_cards"]
}
TEST_CARDS = sorted(card["card_id"] for card in make_edge_case_tables()["test_cards"])
# Enough trials for the last one to be sampled based on earlier results.
TRIALS = 11
PREDICTION_BOUNDS = 1.2 * min(TARGETS.values()), 1.2 * max(TARGETS.values())


def parametrize_jobs(*names):
    """Parametrize a test so that its ``result`` fixture is the output of each named job."""
    return pytest.mark.parametrize("job", names)


@pytest.fixture(scope="module")
def started_jobs(request, spark, awkward_dir):
    """Run the selected jobs concurrently and yield their futures, keyed by job name."""

    def run_job(name):
        options = {"trials": TRIALS} if name.endswith("search") else {}
        return all_jobs()[name](spark, awkward_dir, **options).toArrow().to_pandas()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    assert job_names.keys() <= all_jobs().keys()
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job):
    return started_jobs[job].result()


@parametrize_jobs("outlier_svm")
def test_decision_function_is_linear_in_imputed_inputs(result, awkward_dir):
    inputs = (
        run_reference_query("impute_feature_means", awkward_dir)
        .to_pandas()
        .set_index("card_id")
        .loc[result.card_id]
    )
    design = inputs.assign(intercept=1.0).to_numpy()
    np.testing.assert_allclose(
        design @ np.linalg.lstsq(design, result.score)[0], result.score, atol=1e-8
    )
