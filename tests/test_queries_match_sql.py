"""Check that each built-in job with a SQL equivalent returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from freshjoin.queries.__main__ import find_jobs
from tests.helpers import assert_matches_sql

JOBS_WITH_SQL = [
    pytest.param(job, statement, id=name)
    for name, job in find_jobs().items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
]


@pytest.fixture(scope="module")
def started(request, spark):
    """Yield futures for the selected jobs, run concurrently as one job leaves most cores idle."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_items)
    job_specs = [
        (case["job"], request.getfixturevalue(case["data_dir"])) for case in cases
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (job, data_dir): pool.submit(job, spark, data_dir)
        for job, data_dir in job_specs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "statement"), JOBS_WITH_SQL)
def test_job_matches_reference_sql(started, data_dir, job, statement):
    assert_matches_sql(started[job, data_dir].result(), data_dir, statement)
