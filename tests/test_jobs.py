"""Compare every job with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aerotally.jobs import JOBS
from aerotally.specs import spec_sql
from tests.support import assert_same_table, run_sql

CASES = [(name, "sample") for name, job in JOBS.items() if spec_sql(job)]
CASES += [(name, situation) for situation in ("awkward", "empty") for name in JOBS]


@pytest.fixture(scope="module")
def outcomes(request, spark, strained, sample_data, awkward_data, empty_data):
    """Run the selected cases concurrently, since each spends most of its time waiting on small Spark stages."""
    setups = {
        "sample": (spark.newSession, sample_data),
        "awkward": (strained, awkward_data),
        "empty": (spark.newSession, empty_data),
    }

    def run_job(name, session, data_dir):
        return JOBS[name](session, data_dir).toArrow(), data_dir

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for case in selected_cases:
        session_factory, data_dir = setups[case["situation"]]
        futures[case["name"], case["situation"]] = pool.submit(
            run_job, case["name"], session_factory(), data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "situation"), CASES)
def test_job_matches_reference_sql(outcomes, name, situation):
    actual, data_dir = outcomes[name, situation].result()
    if situation != "empty":
        assert actual.num_rows
    if sql := spec_sql(JOBS[name]):
        assert_same_table(actual, run_sql(data_dir, sql))
    elif situation == "empty":
        assert actual.num_rows == 0
