"""Tests that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardloom.catalog import all_jobs
from cardloom.plain_sql import sql_files
from tests.comparison import assert_same_rows, run_reference_query
from tests.conftest import LARGE_DATA_SETTINGS

JOBS_WITH_REFERENCE_SQL = {
    name: job_fn for name, job_fn in all_jobs().items() if name in sql_files()
}


@pytest.fixture(scope="module")
def results(request, spark, small_dir, awkward_dir):
    """Yield a (table, data_dir) future per selected case. Planning dominates small jobs, so they run concurrently."""
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(name, value)
    large_data_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    setups = {
        "generated": (spark, small_dir),
        "odd_and_as_if_large": (large_data_session, awkward_dir),
    }

    def run_job(name, data):
        session, data_dir = setups[data]
        return JOBS_WITH_REFERENCE_SQL[name](session, data_dir).toArrow(), data_dir

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["generated", "odd_and_as_if_large"])
def test_job_matches_reference_sql(results, name, data):
    actual, data_dir = results[name, data].result()
    assert_same_rows(actual, run_reference_query(name, data_dir))
