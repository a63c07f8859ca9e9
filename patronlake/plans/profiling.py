"""Queries for exact and approximate column profiling and for comparing exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.plans.common import read_distinct_profiles, read_old_and_new_exports
from patronlake.reports import comparison, estimates, gate, profiling
from patronlake.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column."""
    return profiling.profile_columns(read_table(spark, data_dir, "customer_profiles"))


def column_pair_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression slope and correlation for each pair of numeric columns."""
    return profiling.fit_column_pairs(read_distinct_profiles(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per numeric column as a quick check of units and outliers."""
    return estimates.compute_column_quantiles(
        read_table(spark, data_dir, "customer_profiles")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct customer counts in the update log."""
    return estimates.estimate_distinct_customers_by_day(
        read_table(spark, data_dir, "customer_updates")
    )


def frequent_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency customer IDs in the update log, such as a shared guest account."""
    return estimates.find_frequent_customer_ids(
        read_table(spark, data_dir, "customer_updates")
    )


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers added, removed or changed in the new export."""
    return comparison.diff_exports(*read_old_and_new_exports(spark, data_dir))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in each core column between the old and new exports."""
    return comparison.compute_export_drift(*read_old_and_new_exports(spark, data_dir))


def export_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pass/fail checks that determine whether the new export can replace the old one."""
    return gate.run_export_checks(*read_old_and_new_exports(spark, data_dir))
