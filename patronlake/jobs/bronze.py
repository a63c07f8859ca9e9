"""Bronze: parse a raw export into typed rows without changing values or silently dropping lines.

Lines and files that cannot be loaded are written to a quarantine folder with their lineage
and a reason. All checks run before the layer is overwritten, so an export that fails validation
leaves the previous layer in place.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, when, zeroifnull

from patronlake.functions.customers import bit_mask
from patronlake.operators.missing import report_missing_values
from patronlake.operators.partitions import (
    rebalance_for_write,
    coalesce_for_write,
    ensure_parallelism,
)
from patronlake.reports.gate import QualityThresholds, validate_export
from patronlake.schema import (
    RECORD_FIELDS,
    MissingFieldsError,
    get_layer_columns,
    require_record_fields,
)
from patronlake.sinks.files import require_disjoint_paths, write_parquet
from patronlake.sources import json_lines
from patronlake.sources.archives import unpack_lines
from patronlake.sources.folders import read_json_folder, read_landing_folder
from patronlake.sources.tables import has_layer, read_layer
from patronlake.sources.zip_files import OK
from patronlake.workspace import cached, run_concurrently, scale_shuffle_partitions

log = logging.getLogger(__name__)

# Fast path: nearly every record has exactly the expected fields in the expected order.
_FIELD_BITMASK_SQL = f"""if(get(names, place) = array{RECORD_FIELDS}, -1L, aggregate(
    array_intersect(get(names, place), array{RECORD_FIELDS}), 0L,
    (bits, name) -> bits | shiftleft(1L, int(array_position(array{RECORD_FIELDS}, name)) - 1)))"""


class TextIdsError(ValueError):
    """Raised when an export with string ids is loaded as if they were numeric."""

    def __init__(self) -> None:
        super().__init__(
            "most lines are bad only because customer_id is text; use --text-ids"
        )


@dataclass(frozen=True)
class BronzeOptions:
    """Options for ingesting an export.

    ``extra_fields`` are record fields to keep besides the default twelve; they propagate to silver.
    ``text_ids`` parses customer ids as strings. ``fail_on_missing`` makes any null an error
    rather than a warning. ``gate`` rejects an export that differs from the current layer by more
    than the given thresholds. If ``fail_on_absent`` is false, a field absent from every record
    is only reported as missing data.
    """

    extra_fields: Sequence[str] = ()
    text_ids: bool = False
    fail_on_missing: bool = False
    gate: QualityThresholds | None = None
    fail_on_absent: bool = True

    def __post_init__(self) -> None:
        require_record_fields(self.extra_fields)


DEFAULT_OPTIONS = BronzeOptions()


@dataclass(frozen=True)
class BronzeReport:
    """Run summary: record count, nulls by field, rejects by reason and entirely absent fields."""

    records: int
    null_counts: dict[str, int]
    quarantined: dict[str, int]
    absent_fields: list[str]


def ingest_archives(
    spark: SparkSession,
    input_path: str,
    bronze_path: str,
    quarantine_path: str,
    password: str,
    options: BronzeOptions = DEFAULT_OPTIONS,
    manifest_path: str | None = None,
) -> BronzeReport:
    """Overwrite bronze from a landing folder of zip archives, optionally writing a ``manifest``."""
    require_disjoint_paths(
        spark, input_path, bronze_path, quarantine_path, *filter(None, [manifest_path])
    )
    files_df = read_landing_folder(spark, input_path).select(
        "file_name", "file_size", "file_path"
    )
    parsed_df = parse_archives(files_df, password, text_ids=options.text_ids)

    def write_manifest(flattened_df: DataFrame) -> None:
        if manifest_path:
            write_parquet(manifest(files_df, flattened_df), manifest_path)

    return ingest(parsed_df, bronze_path, quarantine_path, options, write_manifest)


def ingest_extracts(
    spark: SparkSession,
    input_path: str,
    bronze_path: str,
    quarantine_path: str,
    options: BronzeOptions = DEFAULT_OPTIONS,
) -> BronzeReport:
    """Overwrite the bronze layer from a folder of JSON Lines files."""
    require_disjoint_paths(spark, input_path, bronze_path, quarantine_path)
    lines_df = ensure_parallelism(read_json_folder(spark, input_path))
    parsed_df = json_lines.parse_lines(lines_df, text_ids=options.text_ids)
    return ingest(parsed_df, bronze_path, quarantine_path, options)


def parse_archives(
    files_df: DataFrame, password: str, *, text_ids: bool = False
) -> DataFrame:
    """Unpack and parse archives; an unusable file yields one row with its status as the reason."""
    parsed_df = json_lines.parse_lines(
        unpack_lines(files_df, password), text_ids=text_ids
    )
    reason = when(col("status") == OK, col("reason")).otherwise(col("status"))
    return parsed_df.withColumn("reason", reason).drop("status")


def ingest(
    parsed_df: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    options: BronzeOptions = DEFAULT_OPTIONS,
    audit_callback: Callable[[DataFrame], None] = lambda df: None,
) -> BronzeReport:
    """Validate parsed lines, then overwrite the quarantine and the bronze layer.

    Raises ``TextIdsError`` if the ids are unexpectedly strings, ``MissingFieldsError`` if a field
    is absent from every record, and, if enabled, ``MissingDataError`` or ``ExportValidationError``.
    Even when validation fails, the quarantine is written and ``audit_callback`` is called with the
    output of ``flatten_parsed_lines``.
    """
    spark = parsed_df.sparkSession
    with cached(
        flatten_parsed_lines(parsed_df, "file_name", extra_fields=options.extra_fields)
    ) as flattened_df:
        report = build_bronze_report(flattened_df)

        def write_quarantine() -> None:
            write_parquet(select_quarantine_rows(flattened_df), quarantine_path)
            if report.quarantined:
                log.warning("quarantined %s in %s", report.quarantined, quarantine_path)

        def validate_and_write() -> None:
            if needs_text_ids(flattened_df, report):
                raise TextIdsError
            if report.absent_fields and options.fail_on_absent:
                raise MissingFieldsError(report.absent_fields)
            report_missing_values(report.null_counts, fail=options.fail_on_missing)
            if options.gate and has_layer(spark, bronze_path):
                with scale_shuffle_partitions(spark, bronze_path):
                    validate_export(
                        read_layer(spark, bronze_path),
                        select_bronze_rows(flattened_df),
                        options.gate,
                    )
            write_parquet(
                coalesce_for_write(select_bronze_rows(flattened_df), report.records),
                bronze_path,
            )

        run_concurrently(
            spark,
            validate_and_write,
            write_quarantine,
            lambda: audit_callback(flattened_df),
        )
    log.info("wrote %d bronze rows to %s", report.records, bronze_path)
    return report


def flatten_parsed_lines(
    parsed_df: DataFrame, *passthrough_cols: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return one narrow row per record and per reject, so that raw text is parsed only once.

    Each record has its line's ``passthrough_cols``, ``record_no`` and the layer columns; other
    fields are reduced to a bit in the ``null_fields`` bitmask. If the line contains an explicit
    null, ``named_fields`` is a bitmask of the fields present, to distinguish null from absent.
    """
    field_exprs = json_lines.build_field_exprs(parsed_df)
    reject_cols_sql = ", ".join(
        [*json_lines.get_lineage_columns(parsed_df), "reason", "line_text"]
    )
    has_null_literal = expr("records IS NOT NULL AND contains(line_text, 'null')")
    exploded_df = parsed_df.withColumn(
        "names", when(has_null_literal, json_lines.extract_field_names())
    ).selectExpr(
        *passthrough_cols,
        f"nvl2(reason, struct({reject_cols_sql}), NULL) AS reject",
        "names",
        "posexplode_outer(records) AS (place, record)",
    )
    return exploded_df.select(
        *passthrough_cols,
        "reject",
        expr(f"{_FIELD_BITMASK_SQL} AS named_fields"),
        expr("place + 1 AS record_no"),
        *(
            expr(f"{field_exprs[name]} AS {name}")
            for name in get_layer_columns(extra_fields)
        ),
        bit_mask([f"{field_exprs[name]} IS NULL" for name in RECORD_FIELDS]).alias(
            "null_fields"
        ),
    )


def select_bronze_rows(flattened_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select the valid records, with ``leading_cols`` followed by the layer columns."""
    return flattened_df.filter("record_no IS NOT NULL").selectExpr(
        *leading_cols, *get_layer_columns(flattened_df.columns)
    )


def select_quarantine_rows(flattened_df: DataFrame) -> DataFrame:
    """Select the rejected rows, with their lineage, reason and raw text."""
    return rebalance_for_write(
        flattened_df.filter("reject IS NOT NULL").select("reject.*")
    )


def manifest(files_df: DataFrame, flattened_df: DataFrame) -> DataFrame:
    """Return the size, status, bad line count and bronze row count of each file in ``files_df``."""
    file_stats_df = flattened_df.groupBy("file_name").agg(
        expr("max(reject.reason) FILTER (WHERE reject.line_no IS NULL) AS status"),
        F.count("reject.line_no").alias("bad_lines"),
        F.count("record_no").alias("bronze_rows"),
    )
    file_sizes_df = files_df.selectExpr("file_name", "file_size AS size_bytes")
    return (
        file_sizes_df.join(file_stats_df, "file_name", "left")
        .fillna(OK, "status")
        .fillna(0)
    )


def null_counts() -> Column:
    """Aggregate the records from ``flatten_parsed_lines`` into an array of null counts by field."""
    null_mask_sql = "if(record_no IS NULL, 0L, null_fields)"
    sum_exprs = (
        f"sum(getbit({null_mask_sql}, {bit}))" for bit in range(len(RECORD_FIELDS))
    )
    return expr(f"array({', '.join(sum_exprs)})")


def build_bronze_report(flattened_df: DataFrame) -> BronzeReport:
    """Count the records, nulls and rejects in one aggregation grouped by reject reason."""
    stats_by_reason = {
        reason: stats
        for reason, *stats in flattened_df.filter(
            "record_no IS NOT NULL OR reject IS NOT NULL"
        )
        .groupBy("reject.reason")
        .agg(F.count("*"), null_counts(), zeroifnull(bit_or("named_fields")))
        .collect()
    }
    record_count, nulls_per_field, present_mask = stats_by_reason.pop(
        None, (0, [0] * len(RECORD_FIELDS), 0)
    )
    is_absent = (
        count == record_count and not present_mask >> bit & 1
        for bit, count in enumerate(nulls_per_field)
    )
    return BronzeReport(
        records=record_count,
        null_counts=dict(zip(RECORD_FIELDS, nulls_per_field)),
        quarantined={
            reason: stats[0] for reason, stats in sorted(stats_by_reason.items())
        },
        absent_fields=list(compress(RECORD_FIELDS, is_absent)),
    )


def needs_text_ids(flattened_df: DataFrame, report: BronzeReport) -> bool:
    """Return whether lines rejected only for having a string id outnumber the valid records."""
    if report.quarantined.get(json_lines.WRONG_TYPE, 0) <= report.records:
        return False
    reparsed_df = json_lines.parse_lines(
        select_quarantine_rows(flattened_df).select("line_text"), text_ids=True
    )
    return reparsed_df.filter("records IS NOT NULL").count() > report.records
