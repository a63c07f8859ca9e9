"""Data quality check for missing values."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class MissingDataError(ValueError):
    """Raised when nulls are found and the caller requires complete data."""


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and null fraction, in a single pass."""
    map_entries = ", ".join(
        f"'{name}', count(*) - count(`{name}`)" for name in df.columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({map_entries}) AS nulls")
        .selectExpr("explode(nulls) AS (column_name, missing_count)", "row_count")
        .selectExpr("*", "try_divide(missing_count, row_count) AS missing_share")
    )


def report_missing_values(
    null_counts: Mapping[str, int], *, fail: bool = False
) -> None:
    """Log a warning listing columns with nulls, or raise ``MissingDataError`` if ``fail``."""
    summary = ", ".join(
        f"{name} ({count})" for name, count in null_counts.items() if count
    )
    if summary and fail:
        raise MissingDataError(f"missing data in {summary}")
    if summary:
        log.warning("missing data in %s", summary)


def check_missing_values(df: DataFrame, *, fail: bool = False) -> DataFrame:
    """Run ``count_missing_values`` eagerly, report any nulls and return the counts."""
    table = count_missing_values(df).toArrow()
    null_counts = zip(
        table["column_name"].to_pylist(), table["missing_count"].to_pylist()
    )
    report_missing_values(dict(null_counts), fail=fail)
    return df.sparkSession.createDataFrame(table)
