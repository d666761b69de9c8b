"""Compare each job that has a single expected output with its reference SQL on sample, edge-case and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from outskirts.cli import get_table_jobs
from outskirts.workspace import scratch_scope
from tests.helpers import assert_matches_sql

JOBS = get_table_jobs()
REFERENCE_QUERIES = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

# Floating-point sums depend on the order of addition.
INEXACT_COLUMNS = {
    "cluster_profile": ["mean_distance"],
    "kmeans_from_kcenter": ["x", "y", "radius"],
    "local_outlier_factors": ["outlier_factor"],
}


@pytest.fixture(scope="module")
def results(request, spark, table_dirs):
    """Yield futures for the selected jobs, run concurrently because query planning dominates on small tables."""

    def run_job(name, tables):
        with scratch_scope(spark):
            return JOBS[name](spark, table_dirs[tables]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is sys.modules[__name__]
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_sql(results, table_dirs, name, tables):
    result = results[name, tables].result()
    assert_matches_sql(
        result,
        REFERENCE_QUERIES[name],
        table_dirs[tables],
        INEXACT_COLUMNS.get(name, ()),
    )
