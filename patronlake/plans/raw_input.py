"""Queries on the raw input: archives and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.operators.partitions import rebalance_for_write
from patronlake.plans.common import resolve_export_password, resolve_output_dir
from patronlake.reports import raw_input
from patronlake.sinks.files import write_and_read_parquet
from patronlake.sources import json_lines
from patronlake.sources.archives import unpack_lines
from patronlake.sources.salvage import salvage_records
from patronlake.sources.tables import read_archives, read_lines


def archive_expand(
    spark: SparkSession, data_dir: str, password: str | None = None
) -> DataFrame:
    """Extract the text lines of all readable archives, with their source archive and member."""
    archives_df = read_archives(spark, data_dir).select(
        "archive_id", "file_size", "file_bytes"
    )
    lines_df = unpack_lines(archives_df, resolve_export_password(password))
    return lines_df.filter("line_no IS NOT NULL").drop("status")


def archive_audit(
    spark: SparkSession, data_dir: str, password: str | None = None
) -> DataFrame:
    """Audit landed files for archive validity, content size and duplicate deliveries."""
    return raw_input.audit_archives(
        read_archives(spark, data_dir), resolve_export_password(password)
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid JSON lines into typed records with all fields and the source line ID."""
    return json_lines.records(
        json_lines.parse_lines(read_lines(spark, data_dir)), ["line_id"]
    )


def json_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid lines to a quarantine directory, with their source and rejection reason."""
    parsed_df = json_lines.parse_lines(read_lines(spark, data_dir))
    invalid_df = json_lines.bad_lines(parsed_df, ["line_id", "file_name", "line_no"])
    return write_and_read_parquet(
        rebalance_for_write(invalid_df),
        f"{resolve_output_dir(spark, output_dir)}/quarantine",
    )


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records recoverable from invalid lines, such as those with a quoted number."""
    parsed_df = json_lines.parse_lines(read_lines(spark, data_dir))
    return salvage_records(json_lines.bad_lines(parsed_df, ["line_id"]), ["line_id"])


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the raw JSON schema, giving each observed field a type that fits all its values."""
    return raw_input.infer_schema(read_lines(spark, data_dir))


def schema_check_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required fields and unexpected fields for each file."""
    return raw_input.schema_check_by_file(read_lines(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue per file across the raw, bronze and silver layers."""
    return raw_input.reconcile_layers(read_lines(spark, data_dir))
