"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from palmares.cli import JOBS
from tests.support import CLUSTER_SETTINGS, assert_matches_sql, run_sql


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    """Check the selected jobs against their SQL on one dataset, in concurrent Spark sessions."""
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(job_name: str) -> None:
        session = spark.newSession()
        if request.param == "odd_dir":
            assert run_sql(data_dir, get_reference_sql(job_name)).num_rows > 0
            for setting, value in CLUSTER_SETTINGS.items():
                session.conf.set(setting, value)
        assert_matches_sql(
            JOBS[job_name](session, data_dir), data_dir, get_reference_sql(job_name)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            job_name: pool.submit(compare_with_sql, job_name) for job_name in job_names
        }


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
