"""Check that every job with reference SQL returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from simledger.catalog import discover_jobs, get_reference_sql
from simledger.model import TABLES
from simledger.plans.loading import write_clustered_tables
from tests.compare import assert_tables_equal, run_job_sql
from tests.stages import generate_edge_case_feeds, write_stage

SQL_JOBS = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}

# Fixture names for each scenario: (Spark session, job input folder, reference SQL input stage).
SCENARIOS = {
    "sample": ("spark", "sample_stage", "sample_stage"),
    "tangled": ("spark", "tangled_stage_with_nan", "tangled_stage_with_nan"),
    "scaled_out": ("scaled_out", "tangled_stage", "tangled_stage"),
    "empty": ("spark", "empty_stage", "empty_stage"),
    "loaded": ("spark", "loaded_tables", "loadable_stage"),
}
CASES = [
    (name, scenario)
    for name, job in SQL_JOBS.items()
    for scenario in SCENARIOS
    if scenario != "loaded" or "folder" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def loadable_stage(tmp_path_factory):
    """Stage edge-case feeds, excluding rows that a load would reject for null required fields."""
    feeds = generate_edge_case_feeds(seed=5)
    for spec in TABLES:
        required = [field.raw_name for field in spec.delivered if field.required]
        feeds[spec.name] = [
            row for row in feeds[spec.name] if None not in map(row.get, required)
        ]
    return write_stage(tmp_path_factory.mktemp("loadable"), **feeds)


@pytest.fixture(scope="module")
def loaded_tables(spark, loadable_stage, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("loaded"))
    write_clustered_tables(spark, loadable_stage, folder)
    return folder


def both_results(job, spark, folder, stage):
    return job(spark, folder).toArrow(), run_job_sql(stage, job)


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since jobs on small tables are mostly idle."""
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            scenario = item.callspec.params["scenario"]
            fixture_values = map(request.getfixturevalue, SCENARIOS[scenario])
            futures[name, scenario] = pool.submit(
                both_results, SQL_JOBS[name], *fixture_values
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "scenario"), CASES)
def test_job_matches_reference_sql(results, name, scenario):
    assert_tables_equal(*results.pop((name, scenario)).result())
