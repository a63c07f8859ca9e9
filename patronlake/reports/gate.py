"""Data quality checks that decide whether a new export can replace the previous one.

An export can be wrong even if every line is valid: half of the files were not sent, all of them
were sent twice, or a field became null or changed its unit. Such problems can only be detected by
comparing with the previous export.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from patronlake.operators.duplicates import count_copies
from patronlake.reports.comparison import compute_export_drift, union_exports
from patronlake.reports.quality import build_quality_metrics
from patronlake.schema import CORE_COLUMNS


@dataclass(frozen=True)
class QualityThresholds:
    """The maximum ``change`` allowed for each check.

    ``distinct_rows`` and ``unit_slope`` limit the relative change in either direction.
    ``duplicate_share`` and the per-column ``null_share`` limit the absolute increase.
    ``distribution`` limits the largest gap between a column's old and new cumulative distribution.
    """

    distinct_rows: float = 0.25
    unit_slope: float = 0.1
    duplicate_share: float = 0.1
    null_share: float = 0.05
    distribution: float = 0.25


DEFAULT_THRESHOLDS = QualityThresholds()


class ExportValidationError(ValueError):
    """A new export differs too much from the one that it would replace."""


def run_export_checks(
    old: DataFrame, new: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per check (per core column for column checks), with a ``passed`` flag.

    For 'distribution', the old and new values are the column's means. A metric that is null in
    the old export has no baseline and passes; one that is null only in the new export fails.
    """
    threshold_map = create_map(
        *(lit(part) for entry in asdict(thresholds).items() for part in entry)
    )
    passed_sql = (
        "coalesce(change <= max_change, old_value IS NULL OR old_value <=> new_value)"
    )
    return (
        _build_table_checks(old, new)
        .union(_build_column_checks(old, new))
        .withColumn("max_change", threshold_map[col("check_name")])
        .withColumn("passed", expr(passed_sql))
    )


def validate_export(
    old: DataFrame, new: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> None:
    """Raise ``ExportValidationError`` if the new export fails any check, listing all failures."""
    failures = [
        f"{row.check_name} of {row.column_name or 'the export'} "
        f"(was {row.old_value}, is {row.new_value})"
        for row in run_export_checks(old, new, thresholds)
        .filter("NOT passed")
        .collect()
    ]
    if failures:
        raise ExportValidationError(
            f"the new export fails on {'; '.join(sorted(failures))}"
        )


def _build_table_checks(old: DataFrame, new: DataFrame) -> DataFrame:
    metrics = (
        count_copies(union_exports(old, new, CORE_COLUMNS))
        .groupBy("is_new")
        .agg(*build_quality_metrics())
    )
    export_filters = ~col("is_new"), col("is_new")

    def pivot_by_export(metric: Column) -> list[Column]:
        return [
            F.max(when(condition, metric.cast("double")))
            for condition in export_filters
        ]

    def relative_change(old_value: Column, new_value: Column) -> Column:
        return F.abs(try_divide(new_value - old_value, old_value))

    row_counts = [zeroifnull(count) for count in pivot_by_export(col("rows_out"))]
    slopes = pivot_by_export(col("slope"))
    duplicate_shares = pivot_by_export(1 - col("rows_out") / col("rows_in"))
    null_column = lit(None).cast("string")
    checks = array(
        _build_check_struct(
            "distinct_rows", null_column, *row_counts, relative_change(*row_counts)
        ),
        _build_check_struct(
            "unit_slope", null_column, *slopes, relative_change(*slopes)
        ),
        _build_check_struct(
            "duplicate_share",
            null_column,
            *duplicate_shares,
            duplicate_shares[1] - duplicate_shares[0],
        ),
    )
    return metrics.agg(checks.alias("checks")).select(inline("checks"))


def _build_column_checks(old: DataFrame, new: DataFrame) -> DataFrame:
    drift = compute_export_drift(old, new)
    old_share = drift.old_null_share
    new_share = drift.new_null_share
    checks = array(
        _build_check_struct(
            "null_share", drift.column_name, old_share, new_share, new_share - old_share
        ),
        _build_check_struct(
            "distribution",
            drift.column_name,
            drift.old_mean,
            drift.new_mean,
            drift.max_gap,
        ),
    )
    return drift.select(inline(checks))


def _build_check_struct(
    name: str, column: Column, old_value: Column, new_value: Column, change: Column
) -> Column:
    return struct(
        lit(name).alias("check_name"),
        column.alias("column_name"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
        change.alias("change"),
    )
