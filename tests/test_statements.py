"""Verify that every job with a reference SQL statement returns exactly the same result."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from nightmart.jobs import JOBS, discover_jobs
from nightmart.statements import has_statement, read_statement
from tests.comparison import assert_tables_equal, run_sql

JOBS_WITH_SQL = {
    job.__name__: job
    for job in [*JOBS.values(), *discover_jobs("steps")]
    if has_statement(job)
}


@pytest.fixture(scope="module")
def sources(small_sample, awkward, empty):
    return {"sample": small_sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Yield a future per selected case. Jobs mostly idle on tiny tables, so run concurrently."""

    def run_job(name, source):
        return JOBS_WITH_SQL[name](spark, sources[source]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(results, sources, name, source):
    expected = run_sql(read_statement(JOBS_WITH_SQL[name]), sources[source])
    assert expected.num_rows > 0 or source == "empty"
    assert_tables_equal(results[name, source].result(), expected)
