"""Test that every query with a reference SQL statement matches its results and has a scalable query plan."""

from importlib import import_module
from pathlib import Path

import pytest

import tillstar
from tests.compare import assert_matches_sql, get_query_plan
from tillstar.cli import QUERY_PACKAGES
from tillstar.concurrency import run_concurrently
from tillstar.statements import statement

LIBRARY_DIR = Path(tillstar.__file__).parent
PACKAGES = sorted(
    package for package in QUERY_PACKAGES if (LIBRARY_DIR / package / "sql").exists()
)
UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "percentile(",
    "ntile(",
)


def check_package_queries(spark, package: str, data_dir: str) -> None:
    """Check a package's queries concurrently, since on small tables each spends most of its time waiting."""
    queries = import_module(f"tillstar.{package}.queries")

    def get_failure_message(name: str) -> str | None:
        result = getattr(queries, name)(spark, data_dir)
        try:
            plan = get_query_plan(result)
            assert not [
                pattern for pattern in UNSCALABLE_PLAN_PATTERNS if pattern in plan
            ]
            assert_matches_sql(result, data_dir, statement(package, name))
        except AssertionError as error:
            return str(error)
        return None

    query_names = sorted(
        {path.stem for path in (LIBRARY_DIR / package / "sql").iterdir()}
        - {"shared_tables"}
    )
    assert run_concurrently(spark, query_names, get_failure_message) == dict.fromkeys(
        query_names
    )


@pytest.mark.parametrize("package", PACKAGES)
def test_queries_match_sql_on_realistic_tables(spark, small_tables, package):
    check_package_queries(spark, package, small_tables)


@pytest.mark.parametrize("package", PACKAGES)
def test_queries_match_sql_on_edge_case_and_skewed_tables(
    spark, awkward, as_if_large, package
):
    check_package_queries(spark, package, awkward)


@pytest.mark.parametrize("package", PACKAGES)
def test_queries_match_sql_without_sales(spark, no_sales, package):
    check_package_queries(spark, package, no_sales)
