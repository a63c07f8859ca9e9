"""Tests that named queries with a SQL equivalent match DuckDB on sample, edge-case and empty data."""

from importlib import import_module

import pytest

from patronlake.plans.catalog import discover_queries
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_sql_runs_on_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"approx_column_quantiles": 39 * 7, "robust_unit_slope": 1}
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )
