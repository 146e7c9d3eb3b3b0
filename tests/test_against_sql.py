"""Tests comparing every query that has a SQL equivalent against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import QUERIES, SQL, assert_rows_equal, get_physical_plan, run_sql

# Queries whose execution strategy depends on input size.
SIZE_DEPENDENT_QUERIES = [
    "purchase_amount_outliers",
    "purchases_append_files",
    "sales_by_city",
    "sales_report",
    "sales_top_categories_per_city",
    "sales_total_strict",
    "stream_purchases_deduplicate",
    "stream_water_risk_alerts",
    "stream_water_yearly_evolution",
    "water_country_means",
    "water_measure_correlations",
    "water_panel_upsert",
    "water_per_capita_spread",
    "water_quality_violations",
    "water_report",
    "water_revision_history",
    "water_risk_frontier",
    "water_similar_countries",
    "water_top_consumers_per_year",
]
END_TO_END_JOBS = [
    name for name, query in QUERIES.items() if not query.__module__.endswith("stages")
]

# These operators compare all pairs of rows or call Python once per row.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


@pytest.fixture(scope="module")
def finished_queries():
    return {}


@pytest.fixture
def run_query(request, spark, finished_queries):
    """Provide a function that returns a query's DataFrame and its collected rows.

    A single query on small tables leaves most cores idle, so a test's first parametrized case runs
    the queries for all selected cases, four at a time. A failing query only fails its own case.
    """
    test_name = request.node.originalname

    def execute_query(name: str, tables_dir: str):
        result_df = QUERIES[name](spark, tables_dir)
        return result_df, result_df.collect()

    def get_result(name: str, tables_dir: str):
        if test_name not in finished_queries:
            cases = (
                item for item in request.session.items if item.originalname == test_name
            )
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                finished_queries[test_name] = {
                    n: pool.submit(execute_query, n, tables_dir) for n in names
                }
        return finished_queries[test_name].pop(name).result()

    return get_result


def assert_matches_sql(run_query, name: str, tables_dir: str) -> None:
    """Assert that a query matches its SQL's schema and rows and uses no forbidden operators."""
    (result_df, rows), expected = run_query(name, tables_dir), run_sql(
        SQL[name], tables_dir
    )
    plan = get_physical_plan(result_df)
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan] == []
    columns = [(column, DUCKDB_TYPES[dtype]) for column, dtype in result_df.dtypes]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_rows_equal(rows, expected.fetchall())


@pytest.mark.parametrize("name", [name for name in END_TO_END_JOBS if name in SQL])
def test_matches_sql_on_sample_tables(run_query, sample_tables, name):
    assert_matches_sql(run_query, name, sample_tables)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_rows(run_query, odd_tables_dir, name):
    assert_matches_sql(run_query, name, odd_tables_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_strategies_match_sql(run_query, odd_tables_dir, as_if_huge, name):
    assert_matches_sql(run_query, name, odd_tables_dir)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_handles_empty_tables(run_query, empty_tables_dir, name):
    if name in SQL:
        assert_matches_sql(run_query, name, empty_tables_dir)
    else:
        _, rows = run_query(name, empty_tables_dir)
        assert len(rows) == (5 if name == "water_depletion_regression" else 0)
