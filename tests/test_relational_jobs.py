"""Tests that compare job output with the job's reference SQL query run in DuckDB."""

import pytest

from linelytics.plans import sql
from linelytics.plans.catalog import JOBS
from tests.support.duck import run_reference_query
from tests.support.tables import assert_same_rows

JOBS_WITH_REFERENCE_SQL = [name for name in sql.names() if name in JOBS]
SLICED_JOBS = (
    "machine_state_load",
    "two_hour_performance",
    "segment_verdicts",
    "write_audit",
    "basket_renumber",
)


@pytest.fixture(scope="module", params=["erratic_dir", "plant_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(run_jobs, folder):
    return run_jobs(JOBS_WITH_REFERENCE_SQL, folder)


@pytest.fixture(scope="module")
def sliced_results(run_jobs, erratic_dir, hot_from):
    with hot_from(5):
        return run_jobs(SLICED_JOBS, erratic_dir)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, folder, job):
    expected_rows = run_reference_query(folder, job)
    assert expected_rows
    assert_same_rows(results[job].result(), expected_rows)


@pytest.mark.parametrize("job", SLICED_JOBS)
def test_slicing_hot_keys_preserves_results(sliced_results, erratic_dir, job):
    assert_same_rows(
        sliced_results[job].result(), run_reference_query(erratic_dir, job)
    )
