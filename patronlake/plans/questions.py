"""Queries for the headline revenue and credit card usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.jobs import gold
from patronlake.plans.common import (
    read_distinct_customers,
    read_distinct_profiles,
    resolve_output_dir,
)
from patronlake.reports import questions, sales
from patronlake.sources.tables import read_table
from patronlake.workspace import pin


def card_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the total revenue of the customers who have paid by credit card."""
    result_df = pin(questions.card_revenue(read_distinct_customers(spark, data_dir)))
    gold.publish_card_revenue(result_df, resolve_output_dir(spark, output_dir))
    return result_df


def female_buyers_card_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the percentage of womenswear buyers who have paid by credit card."""
    result_df = pin(
        questions.compute_female_buyers_card_share(
            read_distinct_customers(spark, data_dir)
        )
    )
    gold.publish_card_share(result_df, resolve_output_dir(spark, output_dir))
    return result_df


def female_buyers_by_card_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count womenswear buyers by credit card flag."""
    return questions.count_female_buyers_by_card_flag(
        read_distinct_customers(spark, data_dir)
    )


def device_average_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean revenue of the customers who have ordered on iOS, Android or desktop."""
    result_df = pin(
        questions.compute_device_average_revenue(
            read_distinct_customers(spark, data_dir)
        )
    )
    gold.publish_device_revenue(result_df, resolve_output_dir(spark, output_dir))
    return result_df


def category_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment method usage and the associated revenue for each category's buyers."""
    return questions.compute_category_payment_share(
        read_distinct_profiles(spark, data_dir)
    )


def device_payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and revenue by device and card usage, with all subtotals."""
    return questions.compute_device_payment_breakdown(
        read_distinct_customers(spark, data_dir)
    )


def duplicate_impact_on_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of duplicates and conflicting IDs on the published metrics."""
    return questions.compute_duplicate_impact(
        read_table(spark, data_dir, "bronze_customers")
    )


def gold_answers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics as of the end of each day."""
    return questions.compute_metrics_by_day(
        read_table(spark, data_dir, "customer_updates")
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily orders, items and revenue from increases in the lifetime totals."""
    bronze_df = read_table(spark, data_dir, "bronze_customers")
    return sales.compute_daily_sales(
        bronze_df, read_table(spark, data_dir, "customer_updates")
    )
