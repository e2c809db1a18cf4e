"""Tests that every job with an exact, deterministic result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from furrow.catalog import all_jobs
from furrow.plain_sql import sql_for
from tests.comparing import assert_matches_sql, collect_rows

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_for(job)]

# Names of the Spark session and dataset fixtures for each case.
CASES = {
    "sample fleet": ("spark", "sample_data"),
    "awkward fleet as if huge": ("spark_as_if_huge", "awkward_data"),
    "empty tables": ("spark", "empty_data"),
}


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single job on small tables leaves most cores idle."""

    def run_and_compare(job, spark, data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), job, data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for params in selected_params:
        name, case = params["name"], params["case"]
        futures[name, case] = pool.submit(
            run_and_compare, JOBS[name], *map(request.getfixturevalue, CASES[case])
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(comparisons, name, case):
    comparisons[name, case].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_data, name
):
    assert collect_rows(JOBS[name](spark, empty_data)) == []
