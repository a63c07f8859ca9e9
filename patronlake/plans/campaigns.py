"""Queries for campaign audience selection and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.jobs import gold
from patronlake.plans.common import (
    read_distinct_customers,
    read_distinct_profiles,
    read_old_and_new_exports,
    resolve_output_dir,
)
from patronlake.reports import audiences, campaigns
from patronlake.schema import CATEGORY_COLUMNS, select_required_columns
from patronlake.sinks.files import write_csv, write_partitioned_csv
from patronlake.sources.tables import read_table


def menswear_campaign_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top decile of menswear buyers by spend per item."""
    campaign_df = campaigns.build_menswear_campaign_list(
        read_distinct_customers(spark, data_dir)
    )
    gold.publish_campaign(campaign_df, resolve_output_dir(spark, output_dir))
    return campaign_df


def approx_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top decile of menswear buyers using an approximate spend-per-item threshold."""
    return campaigns.build_approx_campaign_list(
        read_distinct_customers(spark, data_dir)
    )


def menswear_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all menswear buyers by spend per item."""
    return campaigns.rank_by_spend(read_distinct_customers(spark, data_dir))


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize menswear buyers by spend decile. The campaign targets the top decile."""
    return campaigns.compute_spend_deciles(read_distinct_customers(spark, data_dir))


def category_campaign_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a top-decile campaign list for each of the ten product categories."""
    campaign_lists_df = campaigns.build_category_campaign_lists(
        read_distinct_profiles(spark, data_dir)
    )
    write_partitioned_csv(
        campaign_lists_df.sortWithinPartitions("category", "list_position"),
        f"{resolve_output_dir(spark, output_dir)}/category_lists",
        "category",
        CATEGORY_COLUMNS,
    )
    return campaign_lists_df


def campaign_mailing_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the menswear mailing list of newsletter subscribers, deduplicated by customer."""
    mailing_df = campaigns.mailing_list(
        read_table(spark, data_dir, "customer_profiles")
    )
    write_csv(mailing_df, f"{resolve_output_dir(spark, output_dir)}/mailing_list")
    return mailing_df


def campaign_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who enters, leaves or stays on the menswear list between the old and new exports."""
    new_df = select_required_columns(
        read_table(spark, data_dir, "customer_profiles")
    ).distinct()
    return campaigns.diff_campaign_lists(
        read_distinct_customers(spark, data_dir), new_df
    )


def campaign_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure purchases between the old and new exports for each decile of menswear buyers."""
    return campaigns.backtest_campaign(*read_old_and_new_exports(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on repaired recency, order count and revenue."""
    return audiences.compute_rfm_scores(read_distinct_customers(spark, data_dir))


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repeat customers, lapsed customers and revenue by time since first order."""
    return audiences.compute_tenure_cohorts(read_distinct_customers(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of product categories frequently bought by the same customers."""
    return audiences.compute_category_affinity(read_distinct_profiles(spark, data_dir))
