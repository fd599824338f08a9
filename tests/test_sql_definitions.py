"""Check that every job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendmark import sql_definitions
from lendmark.jobs import JOBS
from tests.support import (
    assert_same_rows,
    read_documented_columns,
    collect_rows,
    run_sql_definition,
)

JOBS_WITH_SQL = sorted(filter(sql_definitions.has, JOBS))
JOBS_WITHOUT_SQL = sorted(set(JOBS) - set(JOBS_WITH_SQL))


def _check_documented_columns(job_name, df):
    assert df.columns == read_documented_columns()[job_name]
    return df


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def runs(request, spark):
    """Run the selected jobs concurrently and yield the input folder and futures by job name."""
    folder = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames and item.callspec.params["runs"] == request.param
    ]

    def run_job(name):
        return collect_rows(
            _check_documented_columns(name, JOBS[name].run(spark, folder))
        )

    with ThreadPoolExecutor(4) as pool:
        yield folder, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(runs, name):
    folder, futures = runs
    assert_same_rows(futures.pop(name).result(), run_sql_definition(name, folder))
