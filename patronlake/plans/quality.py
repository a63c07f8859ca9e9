"""Customer data quality queries for nulls, duplicates, rule violations and unit errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.operators import consistency, duplicates, versions
from patronlake.operators.missing import check_missing_values
from patronlake.operators.partitions import rebalance_for_write
from patronlake.operators.repair import repair_units_by_group
from patronlake.plans.common import (
    read_distinct_customers,
    read_distinct_profiles,
    read_old_and_new_exports,
    resolve_output_dir,
)
from patronlake.reports import linkage, quality
from patronlake.schema import FIRST_AGE, LAST_AGE
from patronlake.sinks.files import write_parquet
from patronlake.sources.tables import read_table
from patronlake.workspace import pin


def missing_values(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Count nulls in each export column. Log any found, or raise if ``fail`` is set."""
    return check_missing_values(
        read_table(spark, data_dir, "customer_profiles"), fail=fail
    )


def profile_rule_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the export's validation results per rule and quarantine invalid rows."""
    profiles_df = read_table(spark, data_dir, "customer_profiles")
    quarantine_path = f"{resolve_output_dir(spark, output_dir)}/rule_quarantine"
    write_parquet(
        rebalance_for_write(quality.find_rule_violations(profiles_df)), quarantine_path
    )
    return quality.summarize_rule_results(profiles_df)


def mended_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incorrect or missing counts in the export using each record's other fields."""
    return consistency.repair_records(read_table(spark, data_dir, "customer_profiles"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated bronze rows with their occurrence counts."""
    return duplicates.duplicate_groups(read_table(spark, data_dir, "bronze_customers"))


def dedupe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the export, keeping all columns."""
    return read_distinct_profiles(spark, data_dir)


def conflicting_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple distinct rows and list the conflicting columns."""
    bronze_df = read_table(spark, data_dir, "bronze_customers")
    return duplicates.find_conflicting_keys(bronze_df, "customer_id")


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze record for each account, plus guest checkouts."""
    return versions.get_latest_records(read_table(spark, data_dir, "bronze_customers"))


def recovered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing customer IDs in the new export by matching against the old export."""
    return linkage.recover_ids(*read_old_and_new_exports(spark, data_dir))


def falling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates where a lifetime count decreased, which always indicates a faulty record."""
    history_df = versions.build_customer_history(
        read_table(spark, data_dir, "customer_updates")
    )
    return quality.find_decreasing_totals(pin(history_df))


def anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose last order appears to predate their first."""
    return quality.find_age_anomalies(read_distinct_customers(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze row counts, duplicates, missing values, invalid ages and the unit slope."""
    return quality.build_quality_report(read_table(spark, data_dir, "bronze_customers"))


def unit_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and magnitude of age anomalies remaining after unit repair."""
    return quality.audit_unit_repair(read_distinct_customers(spark, data_dir))


def unit_repair_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each update's last-order age using the slope fitted for its source system."""
    id_columns = ("update_id", "customer_id", "source_system")
    updates_df = read_table(spark, data_dir, "customer_updates")
    deduplicated_df = updates_df.select(
        *id_columns, "orders", FIRST_AGE, LAST_AGE
    ).distinct()
    return repair_units_by_group(deduplicated_df, "source_system").select(
        *id_columns, "slope", LAST_AGE
    )
