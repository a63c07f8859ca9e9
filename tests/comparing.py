"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import json
import math
from collections import Counter
from pathlib import Path

import duckdb

from patronlake.sources.tables import TABLE_SCHEMAS, get_table_path


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(get_table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def read_output_lines(output_dir):
    """Read CSV or text output as one list of lines per part file, ordered by file name."""
    return [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("part-*"))
    ]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Return the number of rows scanned from files. The DataFrame must not require a shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def collect_task_metrics(spark, log_dir, action):
    """Run ``action`` and count the rows read and shuffled, using an event log in a new ``log_dir``."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    totals = Counter()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
            totals["rows_shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
    return totals


def _sort_key(row):
    exact_key = [(0, "") if v is None or isinstance(v, float) else (1, v) for v in row]
    float_key = [
        (1, float(f"{v:.9g}")) if isinstance(v, float) else (0, 0.0) for v in row
    ]
    return exact_key, float_key


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's columns and rows match a DuckDB query run against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df.collect(), expected.fetchall())
