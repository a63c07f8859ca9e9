"""Diff and drift reports for validating a new export before it replaces the old one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patronlake.operators.distributions import cumulative_counts, with_column_names
from patronlake.schema import CORE_COLUMNS, TOTAL_COLUMNS


def union_exports(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the ``columns`` of both exports, adding an ``is_new`` flag."""
    return old_df.selectExpr(*columns, "false AS is_new").union(
        new_df.selectExpr(*columns, "true")
    )


def _flag_export_membership(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate the combined exports on ``columns``, adding ``in_old`` and ``in_new`` flags.

    Uses an aggregation instead of a join to avoid skew from IDs with very many rows.
    """
    return (
        union_exports(old_df, new_df, columns)
        .groupBy(*columns)
        .agg(expr("NOT every(is_new) AS in_old"), expr("any(is_new) AS in_new"))
    )


def diff_exports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the IDs that were 'added' or 'removed', or whose lifetime totals 'changed'.

    An ID with multiple rows is unchanged only if it has the same set of rows in both exports.
    """
    return (
        _flag_export_membership(old_df, new_df, ["customer_id", *TOTAL_COLUMNS])
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr(
                """CASE WHEN NOT any(in_old) THEN 'added' WHEN NOT any(in_new) THEN 'removed'
                        WHEN any(in_old != in_new) THEN 'changed' END AS change_type"""
            ),
            expr("max(revenue) FILTER (WHERE in_old) AS old_revenue"),
            expr("max(revenue) FILTER (WHERE in_new) AS new_revenue"),
        )
        .filter("change_type IS NOT NULL")
    )


def compute_export_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute drift per numeric core column: null rates, means and Kolmogorov-Smirnov ``max_gap``.

    Statistics use each export's distinct rows. A unit change shows up as a ``max_gap`` close to 1.
    """
    measures = [name for name in CORE_COLUMNS if name != "customer_id"]
    weights = {"old": expr("int(in_old)"), "new": expr("int(in_new)")}
    cdf_diff = (
        "abs(try_divide(old_so_far, old_total) - try_divide(new_so_far, new_total))"
    )
    # Cast to a common type so all columns are counted in a single pass.
    measures_df = _flag_export_membership(old_df, new_df, CORE_COLUMNS).selectExpr(
        "in_old", "in_new", *(f"double({name}) AS {name}" for name in measures)
    )
    stats_df = (
        cumulative_counts(measures_df, measures, weights)
        .groupBy("column_no")
        .agg(
            *(
                expr(
                    f"try_divide(sum({side}_null), sum({side}_null + {side})) AS {side}_null_share"
                )
                for side in weights
            ),
            *(expr(f"max({side}_mean) AS {side}_mean") for side in weights),
            expr(f"max({cdf_diff}) AS max_gap"),
        )
    )
    return with_column_names(stats_df, measures)
