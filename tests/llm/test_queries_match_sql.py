"""Test queries that have a SQL equivalent against DuckDB."""

from collections import Counter

import duckdb
import pytest

from patronlake.llm import queries, queries_sql
from patronlake.sources.tables import get_table_path


@pytest.mark.parametrize("name", ["url_verdicts", "nearest_vectors"])
def test_query_matches_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{get_table_path(sample_dir, table)}'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).fetchall()
    actual = getattr(queries, name)(spark, sample_dir).collect()
    assert expected and Counter(map(tuple, actual)) == Counter(expected)
