"""Tests that each built-in job with a reference SQL query returns the same rows as that query."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import TINY_LIMITS, assert_same_rows, run_sql, session_settings
from trefoil import plans


def discover_jobs_with_sql():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            sql_module = importlib.import_module(module.name)
            for name, job in vars(job_module).items():
                if callable(job) and hasattr(sql_module, name.upper()):
                    yield name, (job, getattr(sql_module, name.upper()))


JOBS = dict(discover_jobs_with_sql())

# Spark's default codegen settings, which the other tests disable for speed.
CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": True,
    "spark.sql.codegen.factoryMode": "FALLBACK",
}

# Maps each scenario to its dataset fixture and Spark session settings.
SCENARIOS = {
    "generated": ("data_dir", CODEGEN_SETTINGS),
    "odd and salted": ("odd_dir", TINY_LIMITS),
    "empty": ("empty_dir", {}),
}


def compare(spark, folder, job, statement):
    result = job(spark, folder)
    expected = run_sql(folder, statement)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""
    fixture_name, settings = SCENARIOS[request.param]
    folder = request.getfixturevalue(fixture_name)
    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    futures = {}
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        for name in reversed(selected_jobs):
            futures[name] = pool.submit(compare, spark, folder, *JOBS[name])
            # Streaming jobs run first, and PySpark's streaming initialization is not thread-safe.
            if len(futures) == 1:
                wait(futures.values())
    return futures


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
