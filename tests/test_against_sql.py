"""Test that every job with a SQL equivalent matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seriesflow.jobs import discover_jobs, load_equivalent_sql
from tests.support import LARGE_DATA_CONF, assert_same_table, run_sql, settings

JOBS = discover_jobs()
CONF_BY_DATASET = {"sample_dir": {}, "awkward_dir": LARGE_DATA_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def started(request, spark):
    """Yield the data directory and a future per selected job. Small jobs mostly wait, so run them concurrently."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [case["name"] for case in cases if case["started"] == request.param]

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if load_equivalent_sql(name)])
def test_result_equals_sql(started, name):
    data_dir, futures = started
    assert_same_table(
        futures.pop(name).result(), run_sql(data_dir, load_equivalent_sql(name))
    )
