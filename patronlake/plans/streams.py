"""Queries that backfill a streaming job from a stored table and return its final output.

Each query needs its own ``output_dir`` because the job stores its checkpoint there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.operators.repair import fit_unit_slope
from patronlake.plans.common import read_distinct_customers, resolve_output_dir
from patronlake.sources.tables import TABLE_SCHEMAS, get_table_path
from patronlake.streaming.answers import CampaignList, HeadlineAnswers
from patronlake.streaming.backfill import backfill
from patronlake.streaming.layers import BronzeStream, DeduplicationStream, SilverStream
from patronlake.streaming.monitors import QualityMonitor, UnitSlopeMonitor
from patronlake.streaming.register import CustomerRegister
from patronlake.streaming.runner import StreamJob


def _backfill_from_table(
    job: StreamJob, data_dir: str, table: str = "customer_updates"
) -> DataFrame:
    id_column = "update_id" if table == "customer_updates" else "line_id"
    return backfill(
        job, get_table_path(data_dir, table), TABLE_SCHEMAS[table], id_column
    )


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest raw JSON lines into the bronze layer."""
    return _backfill_from_table(
        BronzeStream(spark, resolve_output_dir(spark, output_dir)),
        data_dir,
        "export_lines",
    )


def stream_dedupe_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the updates, appending the first occurrence of each record."""
    return _backfill_from_table(
        DeduplicationStream(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each active customer's latest record, repairing units with the bronze-layer slope."""
    slope = fit_unit_slope(read_distinct_customers(spark, data_dir))
    return _backfill_from_table(
        SilverStream(spark, resolve_output_dir(spark, output_dir), slope), data_dir
    )


def stream_customer_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track customers by string ID across full exports, flagging those in the latest export."""
    job = CustomerRegister(spark, resolve_output_dir(spark, output_dir))
    return _backfill_from_table(job, data_dir, "partner_lines")


def stream_gold_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the headline metrics after each micro-batch of updates."""
    return _backfill_from_table(
        HeadlineAnswers(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_campaign_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the menswear campaign list after each micro-batch of updates."""
    return _backfill_from_table(
        CampaignList(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_quality_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incomplete rows, order age anomalies and late arrivals per hour and source system."""
    return _backfill_from_table(
        QualityMonitor(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_unit_slope(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the unit slope per source system and day."""
    return _backfill_from_table(
        UnitSlopeMonitor(spark, resolve_output_dir(spark, output_dir)), data_dir
    )
