"""Queries that build or maintain a data lake layer and return its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.jobs import erasure, gold, merge, series, silver
from patronlake.jobs.incremental import IncrementalBronze
from patronlake.jobs.layers import LakePaths
from patronlake.operators import versions
from patronlake.operators.arrivals import arrival_periods
from patronlake.plans.common import resolve_export_password, resolve_output_dir
from patronlake.schema import SILVER_SCHEMA, select_required_columns
from patronlake.sinks.files import write_and_read_parquet
from patronlake.sources.tables import (
    read_archives,
    read_layer,
    read_lines,
    read_table,
    get_table_path,
)
from patronlake.workspace import create_small_df


def bronze_from_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bronze layer from a parsed export, selecting the core columns in order."""
    profiles_df = spark.read.parquet(get_table_path(data_dir, "customer_profiles"))
    return write_and_read_parquet(
        select_required_columns(profiles_df),
        LakePaths.under(resolve_output_dir(spark, output_dir)).bronze,
    )


def silver_refine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver layer, dropping exact duplicates and converting last-order age to days."""
    lake_paths = LakePaths.under(resolve_output_dir(spark, output_dir))
    silver.refine(
        spark, get_table_path(data_dir, "bronze_customers"), lake_paths.silver
    )
    return spark.read.schema(SILVER_SCHEMA).parquet(lake_paths.silver)


def silver_full_width(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a silver layer with all export columns, not just the core columns."""
    lake_paths = LakePaths.under(resolve_output_dir(spark, output_dir))
    silver.refine(
        spark, get_table_path(data_dir, "customer_profiles"), lake_paths.silver
    )
    return read_layer(spark, lake_paths.silver)


def gold_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver layer, publish the four business answers to gold and read them back."""
    lake_paths = LakePaths.under(resolve_output_dir(spark, output_dir))
    silver.refine(
        spark, get_table_path(data_dir, "bronze_customers"), lake_paths.silver
    )
    gold.publish(spark, lake_paths.silver, lake_paths.gold)
    return gold.read_answers(spark, lake_paths.gold)


def gold_by_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver layer and query it as ``customers`` to answer the four questions in SQL."""
    lake_paths = LakePaths.under(resolve_output_dir(spark, output_dir))
    silver.refine(
        spark, get_table_path(data_dir, "bronze_customers"), lake_paths.silver
    )
    return gold.compute_answers_with_sql(spark, lake_paths.silver)


def layers_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all layers for each export in a series and return the published answers."""
    output_root = resolve_output_dir(spark, output_dir)
    series.backfill_series(read_lines(spark, data_dir, "partner_lines"), output_root)
    return series.read_series_answers(spark, output_root)


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the layers and update log, erase closed accounts and return the erasure report."""
    output_root = resolve_output_dir(spark, output_dir)
    lake_paths = LakePaths.under(output_root)
    log_path = f"{output_root}/updates"
    bronze_df, updates_df, profiles_df = (
        read_table(spark, data_dir, name)
        for name in ("bronze_customers", "customer_updates", "customer_profiles")
    )
    write_and_read_parquet(bronze_df, lake_paths.bronze)
    write_and_read_parquet(updates_df, log_path)
    silver.refine(spark, lake_paths.bronze, lake_paths.silver)
    gold.publish(spark, lake_paths.silver, lake_paths.gold)
    closed_accounts_df = erasure.find_closed_accounts(
        bronze_df.union(select_required_columns(updates_df)), profiles_df
    )
    erasure_reports = erasure.erase(spark, lake_paths, log_path, closed_accounts_df)
    count_columns_ddl = ", ".join(
        f"{name} bigint" for name in erasure.ErasureReport._fields[1:]
    )
    return create_small_df(
        spark, erasure_reports, f"dataset string, {count_columns_ddl}"
    )


def incremental_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    password: str | None = None,
    runs: int = 3,
) -> DataFrame:
    """Incrementally load archives into bronze in arrival order, deduplicating by content."""
    archives_df = read_archives(spark, data_dir)
    bronze_layer = IncrementalBronze(spark, resolve_output_dir(spark, output_dir))
    period_filters = arrival_periods(archives_df, "archive_id", runs)
    for run in range(runs):
        bronze_layer.load(
            archives_df.filter(" OR ".join(period_filters[: run + 1])),
            resolve_export_password(password),
        )
    return bronze_layer.rows()


def bronze_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert customer updates into a stored copy of bronze, in batches ordered by arrival."""
    table = merge.merged_bronze(
        spark, f"{resolve_output_dir(spark, output_dir)}/merged_bronze"
    )
    merge.initialise_from_export(table, read_table(spark, data_dir, "bronze_customers"))
    updates_df = read_table(spark, data_dir, "customer_updates")
    for period_filter in arrival_periods(updates_df, "update_id", batches):
        merge.merge_updates(table, updates_df.filter(period_filter))
    return table.read().drop("exported_at")


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history table of customer versions and their validity periods."""
    history_df = versions.build_customer_history(
        read_table(spark, data_dir, "customer_updates")
    )
    return write_and_read_parquet(
        history_df, f"{resolve_output_dir(spark, output_dir)}/history"
    )
