"""Queries that fit models to customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.models import multivariate, propensity, segments, unit_line
from patronlake.plans.common import read_distinct_customers, read_old_and_new_exports
from patronlake.sources.tables import read_table


def unit_slope_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear regression that infers the unit of last-order age and report fit metrics."""
    return unit_line.fit_summary(read_distinct_customers(spark, data_dir))


def unit_fit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-order customers with large residuals in the unit regression."""
    return unit_line.find_outliers(read_distinct_customers(spark, data_dir))


def unit_slope_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the unit regression to assess its stability and holdout error."""
    return unit_line.cross_validate(read_distinct_customers(spark, data_dir))


def robust_unit_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the unit regression with outliers removed until it converges."""
    return unit_line.robust_fit(read_distinct_customers(spark, data_dir))


def unit_repair_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each customer's last-order age to whole days, preserving values already in days."""
    return unit_line.recency_by_row(read_distinct_customers(spark, data_dir))


def revenue_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing revenue values excluded from the published totals."""
    return multivariate.impute_revenue(read_table(spark, data_dir, "bronze_customers"))


def customer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each customer."""
    return multivariate.anomaly_scores(read_table(spark, data_dir, "bronze_customers"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by purchases and ordering devices."""
    return segments.customer_segments(read_distinct_customers(spark, data_dir))


def reorder_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's reorder probability, training on two consecutive exports."""
    return propensity.reorder_propensity(*read_old_and_new_exports(spark, data_dir))


def menswear_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with no menswear purchases who most resemble the luxury campaign audience."""
    return propensity.menswear_lookalikes(
        read_table(spark, data_dir, "customer_profiles")
    )


def lookalike_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count old-export lookalikes who joined the new export's list, versus a spend-ranked baseline."""
    return propensity.lookalike_backtest(*read_old_and_new_exports(spark, data_dir))
