"""Tests that each job with a SQL definition returns the same rows as that definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_matches_reference
from txmart import definitions

PACKAGES = ("ingest", "streaming", "models", "plans", "quality", "reports", "learning")
JOBS = {
    name: job
    for package in PACKAGES
    for name, job in vars(import_module(f"txmart.{package}.queries")).items()
    if name in definitions.names() and callable(job)
}
# The test datasets are so small that a single job leaves most cores idle.
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module")
def comparisons(
    request, spark, as_if_large, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Submit all selected comparisons to a thread pool and yield their futures, keyed by (job name, dataset)."""
    datasets = {
        "sample": (spark, sample_dir),
        "awkward": (as_if_large, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name: str, dataset: str) -> None:
        session, data_dir = datasets[dataset]
        assert_matches_reference(JOBS[name](session, data_dir), data_dir, name)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["dataset"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name, dataset):
    comparisons[name, dataset].result()
