"""Compare each job that has a SQL statement with DuckDB, on regular and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tabwright.catalog import all_jobs
from tabwright.operators.binning import DuplicateEdgesError
from tabwright.statements import load_sql_statements
from tests.executed_plans import ExecutedPlans
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql

JOBS = all_jobs()
STATEMENTS = load_sql_statements()
# A third of the edge-case rows share the same values, so these jobs get duplicate bin edges.
EXPECTED_FAILURES = [("interaction_features", "odd"), ("scale_and_bin_age", "odd")]


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.fixture(scope="module")
def plans(spark) -> ExecutedPlans:
    return ExecutedPlans(spark)


@pytest.fixture(scope="module")
def comparisons(request, spark, plans, medium_dir, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    edge_case_dir = write_edge_case_tables(medium_dir, tmp_path_factory.mktemp("odd"))
    dirs = {"plain": medium_dir, "odd": edge_case_dir}
    items = (item for item in request.session.items if item.module is request.module)
    test_params = (item.callspec.params for item in items if hasattr(item, "callspec"))
    selected = [(params["name"], params["tables"]) for params in test_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, kind): pool.submit(compare, spark, name, dirs[kind])
        for name, kind in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["plain", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name, tables):
    if (name, tables) in EXPECTED_FAILURES:
        assert isinstance(comparisons[name, tables].exception(), DuplicateEdgesError)
    else:
        comparisons[name, tables].result()


def test_executed_plans_have_no_cartesian_products_or_row_wise_python_udfs(
    comparisons, plans
):
    wait(comparisons.values())
    assert not plans.unscalable()
